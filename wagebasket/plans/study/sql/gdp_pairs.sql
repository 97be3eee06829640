-- uses: gdp_cents
SELECT a.country, a.year, a.cents AS cur, b.cents AS prev,
       (2000 * cur + sign(cur) * abs(prev)) // nullif(2 * prev, 0) AS per_1000
FROM gdp_cents a JOIN gdp_cents b ON b.country = a.country AND b.year = a.year - 1

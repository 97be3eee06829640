-- uses: gdp_pairs
SELECT a.country, a.year, a.per_1000 / 10 AS y_y_gdp_pct, (a.per_1000 - 1000) / 10 AS growth_pct,
       (a.per_1000 - b.per_1000) / 10 AS points_gained
FROM gdp_pairs a LEFT JOIN gdp_pairs b ON b.country = a.country AND b.year = a.year - 1

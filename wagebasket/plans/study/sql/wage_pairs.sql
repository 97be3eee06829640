-- uses: wage_units
SELECT a.industry, a.year_id, a.wage AS cur, b.wage AS prev,
       (2000 * cur + sign(cur) * abs(prev)) // nullif(2 * prev, 0) AS per_1000
FROM wage_units a JOIN wage_units b ON b.industry = a.industry AND b.year_id = a.year_id - 1

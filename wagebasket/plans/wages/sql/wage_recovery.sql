-- uses: positive_falls, wage_units
SELECT f.industry, f.year_id, f.cur::DOUBLE AS avg_wages, f.prev::DOUBLE AS py_avg_wages,
       min(w.year_id) AS recovery_year, arg_min(w.wage, w.year_id)::DOUBLE AS recovery_wages,
       min(w.year_id) - f.year_id AS years_to_recover
FROM positive_falls f
LEFT JOIN wage_units w ON w.industry = f.industry AND w.year_id > f.year_id AND w.wage >= f.prev
GROUP BY f.industry, f.year_id, f.cur, f.prev

-- uses: wage_pairs
SELECT industry, year_id, cur::DOUBLE AS avg_wages, year_id - 1 AS prev_year_id,
       prev::DOUBLE AS py_avg_wages, per_1000 / 1000 AS y_y_koef,
       CASE sign(cur - prev) WHEN -1 THEN 'meziroční pokles' WHEN 0 THEN 'meziroční stagnace'
            ELSE 'meziroční růst' END AS wage_trend
FROM wage_pairs

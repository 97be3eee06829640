-- uses: wage_pairs
SELECT industry, year_id, cur::DOUBLE AS avg_wages, prev::DOUBLE AS py_avg_wages
FROM wage_pairs WHERE sign(cur - prev) * sign(prev) < 0

-- uses: named_wage_figures
WITH means AS (
    SELECT industry, year_id,
           (sum(cents) + sign(sum(cents)) * count(*) * 50) // (100 * count(*)) AS wage
    FROM named_wage_figures GROUP BY industry, year_id)
SELECT a.industry, a.year_id, a.wage::DOUBLE AS avg_wages, b.wage::DOUBLE AS py_avg_wages,
       (2000 * a.wage + sign(a.wage) * b.wage) // (2 * b.wage) / 1000 AS y_y_koef
FROM means a JOIN means b ON b.industry = a.industry AND b.year_id = a.year_id::BIGINT - 1
WHERE b.wage > 0 AND a.wage < b.wage

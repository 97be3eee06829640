-- uses: named_wage_figures
WITH quarters AS (
    SELECT industry, year_id, quarter_id, year_id::BIGINT * 4 + quarter_id AS period,
           (sum(cents) + sign(sum(cents)) * count(*) * 50) // (100 * count(*)) AS wage
    FROM named_wage_figures WHERE quarter_id BETWEEN 1 AND 4 GROUP BY 1, 2, 3)
SELECT a.industry, a.year_id, a.quarter_id, a.wage::DOUBLE AS avg_wages,
       (2000 * a.wage + sign(a.wage) * abs(q.wage)) // nullif(2 * q.wage, 0) / 1000 AS q_q_koef,
       (2000 * a.wage + sign(a.wage) * abs(y.wage)) // nullif(2 * y.wage, 0) / 1000 AS y_y_koef
FROM quarters a
LEFT JOIN quarters q ON q.industry = a.industry AND q.period = a.period - 1
LEFT JOIN quarters y ON y.industry = a.industry AND y.period = a.period - 4

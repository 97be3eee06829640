-- uses: wage_units
WITH ranked AS (
    SELECT industry, year_id, wage::DOUBLE AS avg_wages,
           rank() OVER (PARTITION BY year_id ORDER BY wage DESC) AS wage_rank,
           count(*) OVER (PARTITION BY year_id) AS n_industries
    FROM wage_units WHERE industry IS NOT NULL AND wage IS NOT NULL)
SELECT a.*, b.wage_rank - a.wage_rank AS rank_gain
FROM ranked a LEFT JOIN ranked b ON b.industry = a.industry AND b.year_id = a.year_id - 1

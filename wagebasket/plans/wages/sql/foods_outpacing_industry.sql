-- uses: wage_pairs, price_pairs
SELECT industry, year_id, per_1000 / 10 AS y_y_wages_pct, count(per_10000) AS n_foods,
       count(*) FILTER (per_10000 - 10 * per_1000 > 1000) AS n_outpacing
FROM wage_pairs LEFT JOIN price_pairs USING (year_id)
WHERE per_1000 IS NOT NULL GROUP BY industry, year_id, per_1000

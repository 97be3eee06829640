-- uses: wage_units
SELECT year_id, count(wage) AS n_values, avg(wage) AS mean_wage FROM wage_units GROUP BY year_id

-- uses: wage_units
SELECT industry, year_id, wage / nullif(avg(wage) OVER (PARTITION BY year_id), 0) AS relative_wage
FROM wage_units QUALIFY count(wage) OVER (PARTITION BY year_id) > 0

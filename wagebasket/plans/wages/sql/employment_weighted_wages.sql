-- uses: wage_units
SELECT year_id, count(*) AS n_industries, sum(heads) AS total_headcount, avg(wage) AS plain_wages,
       sum(wage * heads) / sum(heads) AS weighted_wages
FROM wage_units
JOIN (SELECT name AS industry, payroll_year AS year_id, avg(value) AS heads
      FROM payroll JOIN industries ON code = industry_branch_code
      WHERE value_type_code = 7310 AND calculation_code = 100 AND value > 0
      GROUP BY 1, 2) USING (industry, year_id)
WHERE wage > 0 GROUP BY year_id

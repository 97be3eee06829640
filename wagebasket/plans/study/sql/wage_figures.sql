-- Every analysed wage of a listed industry code, in cents.
SELECT i.name AS industry, p.payroll_year AS year_id, p.payroll_quarter AS quarter_id,
       p.received_at, (p.value::DECIMAL(38, 2) * 100)::HUGEINT AS cents
FROM payroll p JOIN industries i ON i.code = p.industry_branch_code
WHERE p.value_type_code = 5958 AND p.calculation_code = 100

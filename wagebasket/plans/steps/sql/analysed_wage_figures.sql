SELECT payroll_id, industry_branch_code, payroll_year, value::DOUBLE AS value
FROM payroll WHERE value_type_code = 5958 AND calculation_code = 100

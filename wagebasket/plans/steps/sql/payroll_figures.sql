SELECT industry_branch_code AS industry_code, payroll_year AS year_id, value_type_code AS measure,
       calculation_code AS basis, value::DOUBLE AS "wage or no. of staff"
FROM payroll

SELECT payroll_id, payroll_year AS year_id, value::DOUBLE AS value
FROM payroll SEMI JOIN prices ON year(date_from) = payroll_year

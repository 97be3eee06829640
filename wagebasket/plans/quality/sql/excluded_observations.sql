SELECT source_table, row_id, year_id,
       CASE WHEN no_code THEN 'null_code' WHEN NOT listed THEN 'unknown_code'
            WHEN year_id IS NULL THEN 'null_year' WHEN common IS NOT TRUE THEN 'year_not_common'
            WHEN value IS NULL THEN 'null_value' END AS reason
FROM (
    SELECT 'prices' AS source_table, price_id AS row_id, year(date_from)::INT AS year_id, value,
           category_code IS NULL AS no_code,
           category_code IN (SELECT code FROM categories) AS listed,
           year(date_from) IN (SELECT payroll_year FROM payroll) AS common
    FROM prices
    UNION ALL
    SELECT 'payroll', payroll_id, payroll_year, value, industry_branch_code IS NULL,
           industry_branch_code IN (SELECT code FROM industries),
           payroll_year IN (SELECT year(date_from) FROM prices)
    FROM payroll WHERE value_type_code = 5958 AND calculation_code = 100)
WHERE reason IS NOT NULL

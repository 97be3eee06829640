WITH amounts AS (
    SELECT 'price' AS kind, name, year(date_from)::INT AS year_id, value, 100 AS steps
    FROM prices JOIN categories ON code = category_code
    WHERE year(date_from) IN (SELECT payroll_year FROM payroll)
    UNION ALL
    SELECT 'wage', name, payroll_year, value, 1
    FROM payroll JOIN industries ON code = industry_branch_code
    WHERE value_type_code = 5958 AND calculation_code = 100
        AND payroll_year IN (SELECT year(date_from) FROM prices)),
in_millionths AS (
    SELECT kind, name, year_id, steps, count(value) AS n_values,
           sum((value::DECIMAL(30, 6) * 1000000)::HUGEINT * steps) AS total
    FROM amounts GROUP BY ALL)
SELECT kind, name, year_id, n_values,
       (total + sign(total) * 500000 * n_values) // nullif(1000000 * n_values, 0) / steps
           AS mean_value
FROM in_millionths

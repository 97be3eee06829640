WITH years AS (
    SELECT year_id, coalesce(p.n, 0) AS price_rows, coalesce(w.n, 0) AS payroll_rows,
           coalesce(w.wages, 0) AS wage_rows, p.n IS NOT NULL AND w.n IS NOT NULL AS is_common
    FROM (SELECT year(date_from)::INT AS year_id, count(*) AS n FROM prices GROUP BY 1) p
    FULL JOIN (SELECT payroll_year AS year_id, count(*) AS n,
                      count(*) FILTER (value_type_code = 5958 AND calculation_code = 100) AS wages
               FROM payroll GROUP BY 1) w USING (year_id)
    WHERE year_id IS NOT NULL)
SELECT *, is_common AND year_id IN (
    SELECT unnest([min(year_id), max(year_id)]) FROM years WHERE is_common) AS is_boundary
FROM years

WITH marked AS (
    SELECT 'prices' AS source_table, category_code IS NULL AS null_key,
           category_code IN (SELECT code FROM categories) AS listed,
           date_from IS NULL AS null_period, value AS amount,
           row_number() OVER (PARTITION BY prices) AS copy
    FROM prices
    UNION ALL
    SELECT 'payroll', industry_branch_code IS NULL,
           industry_branch_code IN (SELECT code FROM industries), payroll_year IS NULL,
           value, row_number() OVER (PARTITION BY payroll)
    FROM payroll
    UNION ALL
    SELECT 'economies', country IS NULL, country IN (SELECT country FROM countries), year IS NULL,
           gdp, row_number() OVER (PARTITION BY economies)
    FROM economies)
SELECT source_table, rule,
       count(*) FILTER (CASE rule
           WHEN 'null_key' THEN null_key
           WHEN 'unknown_key' THEN NOT null_key AND NOT listed
           WHEN 'null_period' THEN null_period
           WHEN 'null_amount' THEN amount IS NULL AND copy IS NOT NULL
           WHEN 'nonpositive_amount' THEN amount <= 0
           ELSE copy > 1 END) AS bad_rows,
       count(copy) AS total_rows
FROM unnest(['prices', 'payroll', 'economies']) AS sources(source_table)
LEFT JOIN marked USING (source_table),
     unnest(['null_key', 'unknown_key', 'null_period', 'null_amount', 'nonpositive_amount',
             'repeated_row']) AS rules(rule)
GROUP BY source_table, rule

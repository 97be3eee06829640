SELECT 'food' AS kind, name, count(DISTINCT code) AS n_codes,
       count(DISTINCT category_code) AS n_used_codes, count(category_code) AS n_rows,
       count(DISTINCT {'quantity': price_value, 'unit': price_unit}) AS n_packs
FROM categories LEFT JOIN prices ON category_code = code
WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT code) > 1
UNION ALL
SELECT 'industry', name, count(DISTINCT code), count(DISTINCT industry_branch_code),
       count(industry_branch_code), NULL
FROM industries LEFT JOIN payroll ON industry_branch_code = code
WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT code) > 1

-- In quarters of a cent, both medians are whole numbers.
WITH observed AS (
    SELECT DISTINCT price_id, category_code, year(date_from)::INT AS year_id,
           (value::DECIMAL(38, 2) * 400)::HUGEINT AS quarters
    FROM prices WHERE category_code IS NOT NULL AND date_from IS NOT NULL AND value IS NOT NULL),
middles AS (
    SELECT category_code, year_id, count(*) AS n, list_sort(list(quarters)) AS sorted,
           (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) // 2 AS middle
    FROM observed GROUP BY category_code, year_id HAVING count(*) >= 8),
spreads AS (
    SELECT category_code, year_id, middle, list_sort([abs(q - middle) FOR q IN sorted]) AS gaps,
           (gaps[(n + 1) // 2] + gaps[n // 2 + 1]) // 2 AS spread
    FROM middles)
SELECT price_id, category_code, year_id, quarters / 400 AS value, middle / 400 AS median_price,
       spread / 400 AS median_deviation
FROM observed JOIN spreads USING (category_code, year_id)
WHERE spread > 0 AND abs(quarters - middle) > 6 * spread

SELECT price_id, category_code, region_code, cur / 100 AS value, prev / 100 AS prev_value,
       (20000 * (cur - prev) + sign(cur - prev) * prev) // (2 * prev) / 100 AS change_pct
FROM (
    SELECT *, (value::DECIMAL(38, 2) * 100)::HUGEINT AS cur,
           lag(cur) OVER (PARTITION BY category_code, region_code ORDER BY received_at, price_id)
               AS prev
    FROM (SELECT DISTINCT * FROM prices)
    WHERE value > 0 AND category_code IS NOT NULL AND region_code IS NOT NULL)
WHERE 4 * abs(cur - prev) > prev

-- uses: price_pairs, wage_pairs
SELECT kind, name, year_id, cur / unit AS amount, prev / unit AS py_amount,
       (20000 * (cur - prev) + sign(cur - prev) * abs(prev)) // nullif(2 * prev, 0) / 100
           AS change_pct
FROM (SELECT 'food' AS kind, food_category AS name, year_id, cur, prev, 100 AS unit FROM price_pairs
      UNION ALL
      SELECT 'industry', industry, year_id, cur, prev, 1 FROM wage_pairs)

-- uses: price_pairs
SELECT food_category, year_id, ['decline', 'flat', 'growth'][sign(cur - prev) + 2] AS price_trend
FROM price_pairs WHERE cur - prev IS NOT NULL

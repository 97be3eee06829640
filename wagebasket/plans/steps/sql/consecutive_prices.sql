-- uses: price_pairs
SELECT food_category, year_id, cur / 100 AS avg_price, prev / 100 AS py_avg_price FROM price_pairs

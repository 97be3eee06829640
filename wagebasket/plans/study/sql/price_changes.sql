-- uses: price_pairs
SELECT food_category, year_id - 1 AS prev_year_id, prev / 100 AS py_avg_price, year_id,
       cur / 100 AS avg_price, per_10000 / 100 AS y_y_koef_pct
FROM price_pairs

-- uses: price_cents
SELECT food_category, price_volume, price_unit, price / 100 AS avg_price, year_id FROM price_cents

-- uses: food_observations
SELECT price_id, food_category, date_from, cents / 100 AS value FROM food_observations

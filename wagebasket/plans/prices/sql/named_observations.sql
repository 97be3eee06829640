-- uses: food_observations
SELECT * FROM food_observations
WHERE food_category IS NOT NULL AND year_id IS NOT NULL AND cents IS NOT NULL

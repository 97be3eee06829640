-- uses: food_observations, wage_units
SELECT food_category, price_unit, year_id, avg(cents / 100 / price_value) AS unit_price,
       mean_wage / unit_price AS quantity_per_wage
FROM food_observations
JOIN (SELECT year_id, avg(wage) AS mean_wage FROM wage_units WHERE wage IS NOT NULL GROUP BY 1)
    USING (year_id)
WHERE cents > 0 AND food_category IS NOT NULL AND price_unit IS NOT NULL
  AND isfinite(price_value) AND price_value > 0
GROUP BY food_category, price_unit, year_id, mean_wage

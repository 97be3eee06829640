-- uses: food_observations
SELECT food_category, year_id,
       arg_min_null(price_value, code) AS price_volume,
       arg_min_null(price_unit, code) AS price_unit,
       (2 * sum(cents) + sign(sum(cents)) * count(cents)) // nullif(2 * count(cents), 0) AS price
FROM food_observations SEMI JOIN payroll ON payroll_year = year_id
GROUP BY food_category, year_id

-- uses: end_year_purchases
SELECT * FROM end_year_purchases
WHERE starts_with(food_category, 'Mlék') OR starts_with(food_category, 'Chléb')

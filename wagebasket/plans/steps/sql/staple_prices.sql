-- uses: annual_prices, staples
SELECT food_category, year_id, avg_price
FROM annual_prices SEMI JOIN staples ON starts_with(food_category, prefix)

-- uses: annual_prices
SELECT food_category, min(year_id) AS first_year, arg_min(avg_price, year_id) AS first_price,
       max(year_id) AS last_year, arg_max(avg_price, year_id) AS last_price, count(*) AS n_years,
       100 * exp(ln(last_price / first_price) / (last_year - first_year)) AS compound_index_pct
FROM annual_prices WHERE food_category IS NOT NULL AND avg_price > 0
GROUP BY food_category HAVING count(*) > 1

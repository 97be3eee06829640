-- uses: growth_points
SELECT year_id, wages_growth_pct, price_growth_pct, gdp_growth_pct AS py_gdp_growth_pct, country
FROM growth_points WHERE lag_years = 1

-- uses: growth_points
SELECT country, unnest(['wages', 'prices']) AS response, lag_years, year_id,
       gdp_growth_pct AS x, unnest([wages_growth_pct, price_growth_pct]) AS y
FROM growth_points

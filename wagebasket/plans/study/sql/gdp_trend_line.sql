-- uses: fit_points, compare_fits
SELECT country, response, lag_years, year_id, x AS gdp_growth_pct, y AS growth_pct,
       intercept + slope * x AS fitted
FROM fit_points LEFT JOIN compare_fits USING (country, response, lag_years)

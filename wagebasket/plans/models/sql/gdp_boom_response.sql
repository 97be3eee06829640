-- uses: growth_points
SELECT country, lag_years, strong_gdp, count(*) AS n_years,
       avg(wages_growth_pct) AS mean_wages_growth_pct,
       avg(price_growth_pct) AS mean_price_growth_pct
FROM (SELECT *, gdp_growth_pct > quantile_disc(gdp_growth_pct, 0.5)
                    OVER (PARTITION BY country, lag_years) AS strong_gdp
      FROM growth_points WHERE gdp_growth_pct IS NOT NULL)
GROUP BY country, lag_years, strong_gdp

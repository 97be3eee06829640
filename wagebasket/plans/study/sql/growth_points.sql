-- uses: index_years, home_growth
SELECT year_id - year AS lag_years, country, year_id, (wages - 1000) / 10 AS wages_growth_pct,
       (foods - 1000) / 10 AS price_growth_pct, growth AS gdp_growth_pct
FROM index_years JOIN home_growth ON year_id - year IN (0, 1)
WHERE rising_only

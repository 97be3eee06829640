-- uses: primary_table_build, secondary_table_build, country_gdp_check, wage_trends
-- uses: declining_industries, purchasing_power, price_changes, mean_price_change
-- uses: cumulative_price_change, price_wage_gap, growth_vs_gdp, growth_vs_lagged_gdp
SELECT 'primary_table_build' AS output_name, count(*) AS row_count FROM primary_table_build
UNION ALL SELECT 'secondary_table_build', count(*) FROM secondary_table_build
UNION ALL SELECT 'country_gdp_check', count(*) FROM country_gdp_check
UNION ALL SELECT 'wage_trends', count(*) FROM wage_trends
UNION ALL SELECT 'declining_industries', count(*) FROM declining_industries
UNION ALL SELECT 'purchasing_power', count(*) FROM purchasing_power
UNION ALL SELECT 'price_changes', count(*) FROM price_changes
UNION ALL SELECT 'mean_price_change', count(*) FROM mean_price_change
UNION ALL SELECT 'cumulative_price_change', count(*) FROM cumulative_price_change
UNION ALL SELECT 'price_wage_gap', count(*) FROM price_wage_gap
UNION ALL SELECT 'growth_vs_gdp', count(*) FROM growth_vs_gdp
UNION ALL SELECT 'growth_vs_lagged_gdp', count(*) FROM growth_vs_lagged_gdp

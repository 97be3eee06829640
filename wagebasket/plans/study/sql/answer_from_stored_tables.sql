-- uses: wage_trends, declining_industries, purchasing_power, price_changes, mean_price_change
-- uses: cumulative_price_change, price_wage_gap, growth_vs_gdp, growth_vs_lagged_gdp
SELECT * FROM (
    SELECT 'wage_trends', industry, year_id, 'y_y_koef', y_y_koef
    FROM wage_trends
    UNION ALL
    SELECT 'declining_industries', industry, NULL, NULL, NULL
    FROM declining_industries
    UNION ALL
    SELECT 'purchasing_power', food_category, year_id, 'units per avg. wage', units_per_avg_wage
    FROM purchasing_power
    UNION ALL
    SELECT 'price_changes', food_category, year_id, 'y_y_koef_pct', y_y_koef_pct
    FROM price_changes
    UNION ALL
    SELECT 'mean_price_change', food_category, NULL, 'avg_y_y_pct', avg_y_y_pct
    FROM mean_price_change
    UNION ALL
    SELECT 'cumulative_price_change', food_category, NULL, 'total_pct_change', total_pct_change
    FROM cumulative_price_change
    UNION ALL
    SELECT 'price_wage_gap', NULL, year_id, 'y_y_w_p_diff_pct', y_y_w_p_diff_pct
    FROM price_wage_gap
    UNION ALL
    SELECT 'growth_vs_gdp', country, year_id, 'gdp_growth_pct', gdp_growth_pct
    FROM growth_vs_gdp
    UNION ALL
    SELECT 'growth_vs_lagged_gdp', country, year_id, 'py_gdp_growth_pct', py_gdp_growth_pct
    FROM growth_vs_lagged_gdp
) AS answers(analysis, subject, year_id, heading, figure)

-- uses: declining_industries, purchasing_power, cumulative_price_change
-- uses: price_wage_gap, compare_fits
SELECT 1 AS question, 'declining industries' AS subject, NULL::INT AS year_id,
       count(*)::DOUBLE AS figure
FROM declining_industries
UNION ALL SELECT 2, food_category, year_id, units_per_avg_wage FROM purchasing_power
UNION ALL SELECT 3, food_category, NULL, total_pct_change FROM cumulative_price_change
          QUALIFY total_pct_change = min(total_pct_change) OVER ()
UNION ALL SELECT 4, 'largest gap', year_id, y_y_w_p_diff_pct FROM price_wage_gap
          QUALIFY y_y_w_p_diff_pct = max(y_y_w_p_diff_pct) OVER ()
UNION ALL SELECT 5, concat_ws('|', country, response, lag_years), NULL, r2 FROM compare_fits
          WHERE fit_rank = 1

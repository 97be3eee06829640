-- uses: price_changes, mean_price_change, cumulative_price_change
SELECT * FROM (
    SELECT 'single_year' AS measure, food_category, year_id, y_y_koef_pct AS figure
    FROM price_changes
    UNION ALL SELECT 'mean_yearly', food_category, NULL, avg_y_y_pct FROM mean_price_change
    UNION ALL SELECT 'cumulative', food_category, NULL, total_pct_change
    FROM cumulative_price_change)
QUALIFY figure = min(figure) OVER (PARTITION BY measure)

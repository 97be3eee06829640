-- uses: index_years
SELECT year_id, wages / 10 AS y_y_wages_pct, foods / 10 AS y_y_price_pct,
       (foods - wages) / 10 AS y_y_w_p_diff_pct
FROM index_years WHERE rising_only

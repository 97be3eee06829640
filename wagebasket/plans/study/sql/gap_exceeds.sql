-- uses: price_wage_gap
SELECT *, y_y_w_p_diff_pct > 10 AS exceeds FROM price_wage_gap

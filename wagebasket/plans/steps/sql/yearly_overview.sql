-- uses: mean_wages, price_wage_gap
SELECT year_id, mean_wage, y_y_wages_pct, y_y_price_pct
FROM mean_wages JOIN price_wage_gap USING (year_id)

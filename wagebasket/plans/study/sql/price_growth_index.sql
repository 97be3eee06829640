-- uses: ratio_means
SELECT rising_only, year_id, n_series, per_1000 / 10 AS y_y_price_pct
FROM ratio_means WHERE kind = 'food'

-- uses: named_observations
SELECT food_category, year_id, count(*) AS n_values, quantile_cont(cents / 100, 0.25) AS p25,
       quantile_cont(cents / 100, 0.5) AS median_price, quantile_cont(cents / 100, 0.75) AS p75
FROM named_observations GROUP BY food_category, year_id

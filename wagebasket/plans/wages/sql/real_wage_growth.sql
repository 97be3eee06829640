-- uses: wage_pairs, ratio_means
SELECT industry, year_id, food / 10 AS food_index,
       (20000 * (cur - prev) + sign(cur - prev) * prev) // (2 * prev) / 100 AS nominal_growth_pct,
       (20000 * (1000 * cur - food * prev) + sign(1000 * cur - food * prev) * food * prev)
           // (2 * food * prev) / 100 AS real_growth_pct,
       nominal_growth_pct > 0 AND real_growth_pct < 0 AS eaten_by_prices
FROM wage_pairs
JOIN (SELECT year_id, per_1000 AS food FROM ratio_means WHERE kind = 'food' AND NOT rising_only)
    USING (year_id)
WHERE cur > 0 AND prev > 0 AND food > 0

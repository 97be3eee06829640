-- uses: wage_pairs, price_pairs, home_growth
SELECT kind, name, country, year_id - year AS lag_years, count(*) AS n,
       regr_slope(y, growth) AS slope, regr_intercept(y, growth) AS intercept,
       if(min(y) < max(y), regr_r2(y, growth), 1) AS r2
FROM (SELECT 'industry' AS kind, industry AS name, year_id, (per_1000 - 1000) / 10 AS y
      FROM wage_pairs
      UNION ALL SELECT 'food', food_category, year_id, (per_10000 - 10000) / 100 FROM price_pairs)
JOIN home_growth ON year BETWEEN year_id - 1 AND year_id
WHERE y IS NOT NULL AND growth IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5 AND min(growth) < max(growth)

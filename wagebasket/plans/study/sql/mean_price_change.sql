-- uses: price_pairs
SELECT food_category,
       ((2 * sum(pct) + sign(sum(pct)) * count(pct)) // nullif(2 * count(pct), 0))::DOUBLE
           AS avg_y_y_pct
FROM (SELECT *, (200 * cur + sign(cur) * abs(prev)) // nullif(2 * prev, 0) AS pct FROM price_pairs)
GROUP BY food_category

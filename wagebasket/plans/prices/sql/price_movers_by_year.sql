-- uses: price_pairs
SELECT year_id, direction,
       row_number() OVER (PARTITION BY year_id, direction
                          ORDER BY factor * per_10000, food_category)::INT AS place,
       food_category, per_10000 / 100 AS y_y_koef_pct
FROM price_pairs, (VALUES ('lowest', 1), ('highest', -1)) AS directions(direction, factor)
WHERE per_10000 IS NOT NULL
QUALIFY place <= 10

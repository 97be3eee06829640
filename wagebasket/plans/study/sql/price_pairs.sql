-- uses: price_cents
SELECT a.food_category, a.year_id, a.price AS cur, b.price AS prev,
       (20000 * cur + sign(cur) * abs(prev)) // nullif(2 * prev, 0) AS per_10000
FROM price_cents a
JOIN price_cents b ON b.food_category = a.food_category AND b.year_id = a.year_id - 1

-- uses: price_cents, panel_span
SELECT a.food_category, a.price_unit, first_year, a.price / 100 AS first_price,
       last_year, b.price / 100 AS last_price,
       (20000 * (b.price - a.price) + sign(b.price - a.price) * abs(a.price))
           // nullif(2 * a.price, 0) / 100 AS total_pct_change
FROM panel_span
JOIN price_cents a ON a.year_id = first_year
JOIN price_cents b ON b.year_id = last_year AND b.food_category = a.food_category

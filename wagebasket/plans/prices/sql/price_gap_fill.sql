-- uses: price_cents
WITH observed AS (FROM price_cents WHERE food_category IS NOT NULL AND price IS NOT NULL),
years AS (
    SELECT food_category, unnest(generate_series(min(year_id), max(year_id)))::INT AS year_id
    FROM observed GROUP BY food_category),
placed AS (
    SELECT y.*, a.price, b.year_id - a.year_id AS span,
           a.price * span + (b.price - a.price) * (y.year_id - a.year_id) AS scaled
    FROM years y
    ASOF JOIN observed a ON a.food_category = y.food_category AND y.year_id >= a.year_id
    ASOF JOIN observed b ON b.food_category = y.food_category AND y.year_id <= b.year_id)
SELECT food_category, year_id,
       if(span = 0, price, (2 * scaled + sign(scaled) * span) // nullif(2 * span, 0)) / 100
           AS avg_price,
       span > 0 AS is_filled
FROM placed

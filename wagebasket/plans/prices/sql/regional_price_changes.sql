-- uses: named_observations
WITH means AS (
    SELECT food_category, region_code, year_id,
           (2 * sum(cents) + sign(sum(cents)) * count(*)) // (2 * count(*)) AS price
    FROM named_observations GROUP BY 1, 2, 3)
SELECT a.food_category, a.region_code, a.year_id, a.price / 100 AS avg_price,
       b.price / 100 AS py_avg_price,
       (20000 * a.price + sign(a.price) * abs(b.price)) // nullif(2 * b.price, 0) / 100
           AS y_y_koef_pct,
       ['decline', 'flat', 'growth'][sign(a.price - b.price) + 2] AS price_trend
FROM means a JOIN means b
  ON b.food_category = a.food_category AND b.region_code = a.region_code
 AND b.year_id = a.year_id - 1

-- uses: named_observations
WITH means AS (
    SELECT food_category, region_code, date_trunc('month', date_from)::DATE AS month_start,
           avg(cents) AS price
    FROM named_observations WHERE cents > 0
    GROUP BY food_category, month_start, ROLLUP (region_code)
    HAVING grouping(region_code) = 1 OR region_code IS NOT NULL)
SELECT a.region_code, a.month_start, count(*) AS n_foods,
       100 * exp(avg(ln(a.price / b.price))) AS y_y_price_pct
FROM means a JOIN means b
  ON b.food_category = a.food_category AND b.region_code IS NOT DISTINCT FROM a.region_code
 AND b.month_start = (a.month_start - INTERVAL 12 MONTH)::DATE
GROUP BY a.region_code, a.month_start

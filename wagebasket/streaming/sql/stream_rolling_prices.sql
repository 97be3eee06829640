-- uses: named_observations
SELECT food_category, (date_trunc('quarter', date_from) - to_months(back))::DATE AS period_start,
       (date_trunc('quarter', date_from) + to_months(12 - back))::DATE AS period_end,
       count(*) AS n_values,
       (2 * sum(cents) + sign(sum(cents)) * count(*)) // (2 * count(*)) / 100 AS avg_price
FROM (SELECT DISTINCT price_id, food_category, date_from, cents FROM named_observations),
     unnest([0, 3, 6, 9]) AS months(back)
GROUP BY 1, 2, 3

-- uses: price_cents, wage_units, panel_span
SELECT food_category, price / 100 AS avg_price, price_unit, year_id,
       total / nullif(n, 0) AS cum_avg_wages,
       (20000 * total + sign(total) * abs(n * price)) // nullif(2 * n * price, 0) / 100
           AS units_per_avg_wage
FROM price_cents
JOIN panel_span ON year_id IN (first_year, last_year)
LEFT JOIN (SELECT year_id, sum(wage) AS total, count(wage) AS n FROM wage_units GROUP BY year_id)
    USING (year_id)

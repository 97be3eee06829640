-- uses: named_observations, staples
SELECT staple, year_id, quarter_id, price / 100 AS avg_price, wage::DOUBLE AS avg_wages,
       (20000 * wage + price) // (2 * price) / 100 AS units_per_avg_wage
FROM (SELECT staple, year_id, quarter(date_from)::INT AS quarter_id,
             (2 * sum(cents) + count(*)) // (2 * count(*)) AS price
      FROM named_observations JOIN staples ON starts_with(food_category, prefix)
      WHERE cents > 0 GROUP BY 1, 2, 3)
JOIN (SELECT payroll_year AS year_id, payroll_quarter AS quarter_id,
             ((sum(value) * 100)::HUGEINT + 50 * count(*)) // (100 * count(*)) AS wage
      FROM payroll WHERE value_type_code = 5958 AND calculation_code = 100 AND value > 0
      GROUP BY 1, 2) USING (year_id, quarter_id)

-- uses: price_cents, wage_units, staples
SELECT industry, year_id, staple, wage::DOUBLE AS avg_wages, cents / 100 AS staple_price,
       (20000 * wage + sign(wage) * cents) // (2 * cents) / 100 AS units_per_wage
FROM wage_units
JOIN (SELECT year_id, staple, (2 * sum(price) + count(*)) // (2 * count(*)) AS cents
      FROM price_cents JOIN staples ON starts_with(food_category, prefix)
      WHERE price > 0 GROUP BY year_id, staple) USING (year_id)
WHERE industry IS NOT NULL AND wage IS NOT NULL

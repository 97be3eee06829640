-- uses: current_prices
SELECT corrected, name AS food_category, year(date_from)::INT AS year_id, count(*) AS n,
       (sum(value) * 100)::HUGEINT AS cents, (2 * cents + sign(cents) * n) // (2 * n) AS price
FROM (SELECT false AS corrected, price_id, category_code, date_from, value FROM prices
      UNION SELECT true, price_id, category_code, date_from, value FROM current_prices)
JOIN categories ON code = category_code
WHERE name IS NOT NULL AND date_from IS NOT NULL AND value IS NOT NULL
GROUP BY 1, 2, 3

SELECT category_code, year_id, (2 * cents + sign(cents) * n) // nullif(2 * n, 0) / 100 AS avg_price
FROM (SELECT category_code, year(date_from)::INT AS year_id, (sum(value) * 100)::HUGEINT AS cents,
             count(value) AS n
      FROM prices GROUP BY 1, 2)

SELECT year(date_from)::INT AS year_id, count(*) AS n_rows, sum(value)::DOUBLE AS value_sum,
       count(*) FILTER (received_at >= TIMESTAMP '2023-01-01') AS added_rows
FROM prices GROUP BY 1

WITH records AS (
    SELECT 'prices' AS feed, price_id, received_at, value, count(*) AS n FROM prices GROUP BY ALL
    UNION ALL
    SELECT 'payroll', payroll_id, received_at, value, count(*) FROM payroll GROUP BY ALL),
ledger AS (
    SELECT feed, date_trunc('quarter', received_at)::DATE AS delivery_start,
           sum(n)::BIGINT AS n_delivered, count(*) AS n_new, sum(n - 1)::BIGINT AS n_repeated,
           sum(value)::DOUBLE AS new_value_sum
    FROM records GROUP BY ALL)
SELECT *, (sum(n_new) OVER (PARTITION BY feed ORDER BY delivery_start))::BIGINT AS n_stored
FROM ledger

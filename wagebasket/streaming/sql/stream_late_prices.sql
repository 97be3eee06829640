SELECT date_trunc('week', received_at)::DATE AS week_start, count(*) AS n_observations,
       count(*) - count(date_from) AS n_undated, count(*) FILTER (delay > 30) AS n_late,
       count(*) FILTER (delay > 30 AND year(date_from) < year(received_at)) AS n_reopening,
       max(delay)::INT AS max_delay_days
FROM (SELECT DISTINCT *, received_at::DATE - date_from AS delay FROM prices)
GROUP BY 1

-- uses: wage_pairs
SELECT year_id, count(*) FILTER (cur < prev) AS n_decline, count(*) FILTER (cur = prev) AS n_flat,
       count(*) FILTER (cur > prev) AS n_growth, count(*) - count(cur - prev) AS n_unknown,
       n_growth = count(*) AS all_grew
FROM wage_pairs GROUP BY year_id

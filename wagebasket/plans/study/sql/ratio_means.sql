-- uses: price_pairs, wage_pairs
-- Ratios are cut at 18 places; the odd 50 lifts a mean that the cut left just short of a half.
SELECT kind, rising_only, year_id, count(*) AS n_series,
       sum(cur * 1000000000000000000 // prev) // count(*) AS mean,
       (mean + sign(mean) * 500000000000050) // 1000000000000000 AS per_1000
FROM (SELECT 'food' AS kind, year_id, cur, prev FROM price_pairs
      UNION ALL SELECT 'industry', year_id, cur, prev FROM wage_pairs),
     unnest([true, false]) AS modes(rising_only)
WHERE cur IS NOT NULL AND prev <> 0 AND (NOT rising_only OR sign(cur - prev) = sign(prev))
GROUP BY kind, rising_only, year_id

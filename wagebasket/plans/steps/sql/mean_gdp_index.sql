-- uses: gdp_pairs
SELECT year, (mean + sign(mean) * 500000001) // 1000000000 / 10 AS y_y_gdp_pct
FROM (SELECT year, sum(cur * 1000000000000 // nullif(prev, 0)) // count(nullif(prev, 0)) AS mean
      FROM gdp_pairs GROUP BY year)

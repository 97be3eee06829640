-- uses: wage_units
-- The moments are whole numbers: n times the centred sums.
SELECT industry, n, xy / nullif(xx, 0) AS slope, mean_y - slope * mean_x AS intercept,
       CASE WHEN xx > 0 THEN if(yy > 0, slope * xy / yy, 1) END AS r2
FROM (SELECT industry, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
             n * sum(x * x) - sum(x) * sum(x) AS xx, n * sum(y * y) - sum(y) * sum(y) AS yy,
             n * sum(x * y) - sum(x) * sum(y) AS xy
      FROM (SELECT industry, year_id AS x, wage AS y FROM wage_units WHERE wage IS NOT NULL)
      GROUP BY industry)

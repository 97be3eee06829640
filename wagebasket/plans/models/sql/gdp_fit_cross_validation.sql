-- uses: fit_points
SELECT country, response, lag_years, count(*) AS n,
       sqrt(avg((y - by_line) ^ 2)) AS model_rmse, sqrt(avg((y - by_mean) ^ 2)) AS baseline_rmse
FROM (
    SELECT country, response, lag_years, a.x, a.y, avg(b.y) AS by_mean,
           regr_intercept(b.y, b.x) + regr_slope(b.y, b.x) * a.x AS by_line
    FROM fit_points a JOIN fit_points b USING (country, response, lag_years)
    WHERE a.x IS NOT NULL AND b.x IS NOT NULL AND a.year_id <> b.year_id
    GROUP BY country, response, lag_years, a.year_id, a.x, a.y)
GROUP BY country, response, lag_years HAVING count(*) >= 4 AND count(DISTINCT x) >= 3

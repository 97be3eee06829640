-- uses: fit_points
SELECT *, row_number() OVER (
    PARTITION BY country ORDER BY round(r2, 9) DESC NULLS LAST, lag_years, response)::INT
    AS fit_rank
FROM (
    SELECT country, response, lag_years, count(*) AS n,
           if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
           if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
           if(min(x) < max(x), if(min(y) < max(y), regr_r2(y, x), 1), NULL) AS r2
    FROM fit_points WHERE x IS NOT NULL GROUP BY country, response, lag_years)

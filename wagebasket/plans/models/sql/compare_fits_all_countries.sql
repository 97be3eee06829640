-- uses: index_years, gdp_pairs
WITH points AS (
    SELECT country, unnest(['wages', 'prices']) AS response, year_id - year AS lag_years,
           (per_1000 - 1000) / 10 AS x, (unnest([wages, foods]) - 1000) / 10 AS y
    FROM index_years JOIN gdp_pairs ON year BETWEEN year_id - 3 AND year_id
    WHERE rising_only AND per_1000 IS NOT NULL),
fits AS (
    SELECT country, response, lag_years, count(*) AS n, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept, if(min(y) < max(y), regr_r2(y, x), 1) AS r2
    FROM points GROUP BY 1, 2, 3 HAVING count(*) >= 5 AND min(x) < max(x))
SELECT *, row_number() OVER (
    PARTITION BY response ORDER BY round(r2, 6) DESC, lag_years, country) AS fit_rank
FROM fits

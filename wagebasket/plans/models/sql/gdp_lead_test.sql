-- uses: wage_pairs, gdp_pairs
-- The moments are whole numbers: n times the centred sums, in tenths of a point.
WITH points AS (
    SELECT a.industry, country, a.per_1000 AS y, b.per_1000 AS p, g.per_1000 AS x
    FROM wage_pairs a
    JOIN wage_pairs b ON b.industry = a.industry AND b.year_id = a.year_id - 1
    JOIN gdp_pairs g ON g.year = a.year_id - 1 AND starts_with(country, 'Czech')
    WHERE y + p + x IS NOT NULL),
moments AS (
    SELECT industry, country, count(*) AS n,
           n * sum(y * y) - sum(y) * sum(y) AS yy, n * sum(p * p) - sum(p) * sum(p) AS pp,
           n * sum(x * x) - sum(x) * sum(x) AS xx, n * sum(p * x) - sum(p) * sum(x) AS px,
           n * sum(p * y) - sum(p) * sum(y) AS py, n * sum(x * y) - sum(x) * sum(y) AS xy
    FROM points GROUP BY industry, country HAVING count(*) >= 8),
fits AS (
    SELECT *, nullif(pp * xx - px * px, 0) AS determinant,
           (pp * xy - px * py) / determinant AS on_x, (xx * py - px * xy) / determinant AS on_p,
           (yy - py * (py / pp)) / (100 * n) AS without_gdp,
           (yy - on_p * py - on_x * xy) / (100 * n) AS with_gdp
    FROM moments)
SELECT industry, country, n, if(with_gdp >= 1e-6, on_x, NULL) AS gdp_coefficient,
       if(with_gdp >= 1e-6, (without_gdp - with_gdp) * (n - 3) / with_gdp, NULL) AS f_statistic
FROM fits

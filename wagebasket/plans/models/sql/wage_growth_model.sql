-- uses: wage_pairs, home_growth
WITH changes AS (
    SELECT industry, year_id, 100 * ln(cur / prev) AS y FROM wage_pairs WHERE cur > 0 AND prev > 0),
cases AS (
    SELECT a.*, b.y AS p, x, a.year_id <= max(a.year_id) OVER () - 3 AS trains
    FROM changes a
    JOIN changes b ON b.industry = a.industry AND b.year_id = a.year_id - 1
    JOIN (SELECT year, avg(growth) AS x FROM home_growth WHERE growth IS NOT NULL GROUP BY year)
        ON year = a.year_id - 1),
model AS (
    SELECT var_pop(p) * var_pop(x) - covar_pop(p, x) ^ 2 AS spread,
           if(spread > 1e-13 * var_pop(p) * var_pop(x) AND min(x) < max(x) AND min(p) < max(p),
              spread, NULL) AS determinant,
           (var_pop(x) * covar_pop(p, y) - covar_pop(p, x) * covar_pop(x, y)) / determinant AS on_p,
           (var_pop(p) * covar_pop(x, y) - covar_pop(p, x) * covar_pop(p, y)) / determinant AS on_x,
           avg(y) - on_p * avg(p) - on_x * avg(x) AS base
    FROM cases WHERE trains)
SELECT industry, year_id, y AS actual_growth, base + on_p * p + on_x * x AS predicted_growth
FROM cases, model WHERE NOT trains

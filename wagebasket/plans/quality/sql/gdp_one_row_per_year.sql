SELECT country, year, gdp::DOUBLE AS gdp, population, count(*) OVER same AS n_rows,
       count(DISTINCT e.gdp) OVER same > 1 AS conflicting
FROM economies e
WHERE country IS NOT NULL AND year IS NOT NULL AND e.gdp IS NOT NULL
WINDOW same AS (PARTITION BY country, year)
QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY e.gdp, population NULLS FIRST) = 1

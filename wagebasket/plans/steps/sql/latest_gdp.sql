-- uses: gdp_cents
SELECT country, year, cents / 100 AS gdp FROM gdp_cents
QUALIFY year = max(year) OVER (PARTITION BY country)

-- uses: gdp_pairs
SELECT country, year, (per_1000 - 1000) / 10 AS growth
FROM gdp_pairs WHERE starts_with(country, 'Czech')

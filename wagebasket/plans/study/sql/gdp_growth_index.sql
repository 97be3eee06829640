-- uses: gdp_pairs
SELECT country, year, per_1000 / 10 AS y_y_gdp_pct FROM gdp_pairs

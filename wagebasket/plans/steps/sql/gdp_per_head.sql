SELECT country, year, gdp / nullif(population, 0) AS gdp_per_head FROM economies

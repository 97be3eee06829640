SELECT country, year, gdp::DOUBLE AS gdp FROM economies WHERE gdp IS NOT NULL

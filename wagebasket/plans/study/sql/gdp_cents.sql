SELECT country, year, (min(gdp)::DECIMAL(38, 2) * 100)::HUGEINT AS cents
FROM economies
WHERE country IS NOT NULL AND year IS NOT NULL AND gdp IS NOT NULL
GROUP BY country, year

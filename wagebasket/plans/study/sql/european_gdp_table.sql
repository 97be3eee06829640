-- uses: secondary_table_build
SELECT * FROM secondary_table_build
WHERE country IN (SELECT country FROM countries WHERE continent = 'Europe')

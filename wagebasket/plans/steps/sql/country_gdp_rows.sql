-- uses: country_gdp_check
SELECT * FROM country_gdp_check

-- uses: annual_prices, annual_wages
SELECT * FROM annual_prices UNION BY NAME SELECT * FROM annual_wages

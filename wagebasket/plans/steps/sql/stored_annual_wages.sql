-- uses: annual_wages
SELECT * FROM annual_wages

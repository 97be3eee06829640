-- uses: annual_wages, wage_slopes
SELECT w.*, intercept + slope * year_id AS fitted
FROM annual_wages w LEFT JOIN wage_slopes s ON s.industry IS NOT DISTINCT FROM w.industry

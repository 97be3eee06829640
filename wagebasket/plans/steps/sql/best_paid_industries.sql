-- uses: annual_wages
SELECT * FROM annual_wages QUALIFY avg_wages = max(avg_wages) OVER (PARTITION BY year_id)

-- uses: annual_wages
SELECT * FROM annual_wages QUALIFY year_id IN (min(year_id) OVER (), max(year_id) OVER ())

-- uses: annual_wages
SELECT industry, a.year_id AS first_year_id, a.avg_wages AS first_avg_wages,
       b.year_id AS last_year_id, b.avg_wages AS last_avg_wages
FROM (FROM annual_wages QUALIFY year_id = min(year_id) OVER ()) a
JOIN (FROM annual_wages QUALIFY year_id = max(year_id) OVER ()) b USING (industry)

-- uses: price_cents, wage_units
SELECT min(year_id) AS first_year, max(year_id) AS last_year
FROM (SELECT year_id FROM price_cents UNION ALL SELECT year_id FROM wage_units)

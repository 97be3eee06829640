-- uses: price_cents, wage_units, gdp_cents
WITH observed AS (
    SELECT 'food' AS kind, food_category AS name, year_id FROM price_cents WHERE price IS NOT NULL
    UNION ALL SELECT 'industry', industry, year_id FROM wage_units WHERE wage IS NOT NULL
    UNION ALL SELECT 'country', country, year FROM gdp_cents)
SELECT a.kind, a.name, a.year_id + 1 AS gap_start, min(b.year_id) - 1 AS gap_end,
       min(b.year_id)::BIGINT - a.year_id - 1 AS missing_years
FROM observed a JOIN observed b ON b.kind = a.kind AND b.name = a.name AND b.year_id > a.year_id
GROUP BY a.kind, a.name, a.year_id
HAVING missing_years > 0

-- uses: index_years
WITH linked AS (FROM index_years WHERE NOT rising_only AND wages > 0 AND foods > 0),
based AS (
    SELECT a.year_id, max(b.year_id) - 1 AS base_year
    FROM linked a JOIN linked b ON b.year_id <= a.year_id
    WHERE b.year_id - 1 NOT IN (SELECT year_id FROM linked) GROUP BY a.year_id)
SELECT a.year_id, base_year, 100 * product(wages / 1000) AS wage_level,
       100 * product(foods / 1000) AS price_level, 100 * wage_level / price_level AS real_wage_level
FROM based a JOIN linked b ON b.year_id > base_year AND b.year_id <= a.year_id
GROUP BY a.year_id, base_year

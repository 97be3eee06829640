-- uses: positive_falls
WITH starts AS (
    SELECT a.* FROM positive_falls a
    ANTI JOIN positive_falls b ON b.industry = a.industry AND b.year_id = a.year_id - 1),
ends AS (
    SELECT a.* FROM positive_falls a
    ANTI JOIN positive_falls b ON b.industry = a.industry AND b.year_id = a.year_id + 1)
SELECT s.industry, s.year_id AS start_year, e.year_id AS end_year,
       e.year_id - s.year_id + 1 AS n_years, s.prev::DOUBLE AS wage_before,
       e.cur::DOUBLE AS wage_after,
       (20000 * (e.cur - s.prev) - s.prev) // (2 * s.prev) / 100 AS total_pct_change
FROM starts s ASOF JOIN ends e ON e.industry = s.industry AND s.year_id <= e.year_id

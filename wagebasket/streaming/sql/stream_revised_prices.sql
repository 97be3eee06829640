-- uses: means_around_revisions
SELECT food_category, year_id, n AS n_values, price / 100 AS avg_price
FROM means_around_revisions WHERE corrected

-- uses: means_around_revisions
SELECT food_category, year_id, a.price / 100 AS old_price, b.price / 100 AS new_price,
       coalesce(a.n, 0) AS old_n, coalesce(b.n, 0) AS new_n,
       CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind
FROM (FROM means_around_revisions WHERE NOT corrected) a
FULL JOIN (FROM means_around_revisions WHERE corrected) b USING (food_category, year_id)
WHERE a.price IS DISTINCT FROM b.price

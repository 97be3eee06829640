WITH winners AS (
    SELECT * FROM price_revisions
    WHERE price_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY price_id ORDER BY revised_at DESC, revision_id DESC) = 1)
SELECT price_id, category_code, date_from, value, region_code, true AS revised
FROM winners WHERE change_type = 'upsert'
UNION
SELECT price_id, category_code, date_from, value, region_code, false
FROM prices ANTI JOIN winners USING (price_id)

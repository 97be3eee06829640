-- uses: ratio_means
SELECT rising_only, year_id, w.per_1000 AS wages, f.per_1000 AS foods
FROM ratio_means w JOIN ratio_means f USING (rising_only, year_id)
WHERE w.kind = 'industry' AND f.kind = 'food'

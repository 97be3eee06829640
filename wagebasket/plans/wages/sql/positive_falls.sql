-- uses: wage_pairs
SELECT * FROM wage_pairs WHERE 0 < cur AND cur < prev

-- uses: wage_pairs
SELECT DISTINCT industry FROM wage_pairs WHERE sign(cur - prev) * sign(prev) < 0

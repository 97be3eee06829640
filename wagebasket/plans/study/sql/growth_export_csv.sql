-- uses: growth_points
SELECT * FROM growth_points

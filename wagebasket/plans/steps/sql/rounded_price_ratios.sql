-- uses: price_pairs
SELECT food_category, year_id, ratios[1] AS places_0, ratios[2] AS places_1, ratios[3] AS places_2,
       ratios[4] AS places_3, ratios[5] AS places_4
FROM (SELECT *, [(2 * unit * cur + sign(cur) * abs(prev)) // nullif(2 * prev, 0) / unit
                 FOR unit IN [1, 10, 100, 1000, 10000]] AS ratios
      FROM price_pairs)

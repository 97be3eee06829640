-- uses: gdp_pairs, wage_growth_index
SELECT country, year_id, (per_1000 - 1000) / 10 AS gdp_growth_pct, y_y_wages_pct
FROM gdp_pairs JOIN wage_growth_index ON year = year_id - 1 AND rising_only

-- uses: end_year_purchases
SELECT staple, food_category, year_id, avg_price, units_per_avg_wage
FROM end_year_purchases
JOIN (VALUES ('milk', 'mlek'), ('bread', 'chleb')) AS staples(staple, stem)
    ON starts_with(lower(strip_accents(food_category)), stem)

-- uses: wage_units
SELECT year_id, industry, wage::DOUBLE AS avg_wages FROM wage_units

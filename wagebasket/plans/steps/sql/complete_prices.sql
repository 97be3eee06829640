SELECT price_id, category_code, date_from, value::DOUBLE AS value
FROM prices WHERE category_code IS NOT NULL AND date_from IS NOT NULL AND value IS NOT NULL

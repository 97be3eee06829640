SELECT price_id, date_from, year(date_from)::INT AS year_id FROM prices

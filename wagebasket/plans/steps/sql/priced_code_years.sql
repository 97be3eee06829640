SELECT category_code, year(date_from)::INT AS year_id FROM prices GROUP BY 1, 2

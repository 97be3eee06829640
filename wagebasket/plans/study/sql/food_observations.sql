-- Every price of a listed food code, in cents.
SELECT p.price_id, c.code, c.name AS food_category, c.price_value, c.price_unit, p.region_code,
       p.date_from, year(p.date_from)::INT AS year_id,
       (p.value::DECIMAL(38, 2) * 100)::HUGEINT AS cents
FROM prices p JOIN categories c ON c.code = p.category_code

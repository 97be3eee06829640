SELECT name, price_value, price_unit FROM categories
QUALIFY row_number() OVER (
    PARTITION BY name ORDER BY price_value NULLS LAST, price_unit NULLS LAST) = 1

-- uses: staples
SELECT categories.* FROM categories JOIN staples ON starts_with(name, prefix)
WHERE price_value = 1 AND price_unit = if(staple = 'milk', 'l', 'kg')

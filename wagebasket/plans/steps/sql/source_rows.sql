SELECT * REPLACE (value::DOUBLE AS value) FROM prices

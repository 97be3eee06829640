-- uses: current_prices
SELECT * REPLACE (value::DOUBLE AS value) FROM current_prices

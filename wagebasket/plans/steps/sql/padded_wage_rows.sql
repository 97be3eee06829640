-- uses: annual_wages
SELECT NULL::TEXT AS food_category, NULL::DOUBLE AS price_volume, NULL::TEXT AS price_unit,
       NULL::DOUBLE AS avg_price, *
FROM annual_wages

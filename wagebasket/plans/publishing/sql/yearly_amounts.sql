-- uses: primary_table_build
SELECT 'primary' AS relation, year_id, count(*) AS n_rows,
       sum(coalesce(avg_price, avg_wages)::DECIMAL(38, 2))::DOUBLE AS amount_sum
FROM primary_table_build GROUP BY ALL
UNION ALL
SELECT 'secondary', year, count(*), sum(gdp)::DOUBLE
FROM economies WHERE gdp IS NOT NULL GROUP BY ALL

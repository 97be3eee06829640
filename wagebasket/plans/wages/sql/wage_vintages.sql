-- uses: named_wage_figures
WITH months AS (
    SELECT DISTINCT industry, year_id, date_trunc('month', received_at)::DATE AS vintage
    FROM named_wage_figures),
known AS (
    SELECT industry, year_id, vintage, count(*) AS n_values,
           (sum(cents) + sign(sum(cents)) * count(*) * 50) // (100 * count(*)) AS wage
    FROM months JOIN named_wage_figures USING (industry, year_id)
    WHERE received_at < vintage + INTERVAL 1 MONTH GROUP BY 1, 2, 3)
SELECT industry, year_id, vintage, n_values, wage::DOUBLE AS avg_wages,
       (first(wage) OVER (PARTITION BY industry, year_id ORDER BY vintage DESC) - wage)::DOUBLE
           AS later_revision
FROM known

-- uses: wage_figures
SELECT industry, year_id,
       (sum(cents) + sign(sum(cents)) * count(cents) * 50) // nullif(100 * count(cents), 0) AS wage
FROM wage_figures SEMI JOIN prices ON year(date_from) = year_id
GROUP BY industry, year_id

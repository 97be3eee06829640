-- uses: wage_figures
SELECT * FROM wage_figures WHERE industry IS NOT NULL AND year_id IS NOT NULL AND cents IS NOT NULL

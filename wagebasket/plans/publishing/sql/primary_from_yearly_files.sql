-- uses: primary_table_build
SELECT * FROM primary_table_build

-- uses: secondary_table_build
SELECT * FROM secondary_table_build

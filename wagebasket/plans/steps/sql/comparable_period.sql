-- uses: panel_span
SELECT * FROM panel_span

-- uses: mean_price_change
SELECT * FROM mean_price_change

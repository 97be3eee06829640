SELECT category_code, region_code FROM prices
UNION SELECT category_code, region_code FROM price_revisions

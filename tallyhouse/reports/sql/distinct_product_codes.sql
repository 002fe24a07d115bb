-- uses: gold_dim_products
SELECT count(DISTINCT stock_code) AS total_codigos_unicos,
       count(*) FILTER (coalesce(description, '') = '') AS undescribed_codes
FROM gold_dim_products

-- uses: silver_transactions, gold_dim_products, catalog_current
SELECT source_dataset, source_row, t.stock_code, invoice_date, quantity, unit_price,
       coalesce(c.product_name, p.description) AS product_name,
       coalesce(c.category, p.category) AS category,
       coalesce(c.provider_country, p.provider_country) AS provider_country,
       coalesce(c.is_active, p.is_active) AS is_active, c.entry_id IS NOT NULL AS in_catalog
FROM silver_transactions t
JOIN gold_dim_products p ON p.stock_code = t.stock_code
LEFT JOIN catalog_current c
       ON c.stock_code = regexp_replace(t.stock_code, '[\t-\r\x{85}\pZ]', '', 'g')

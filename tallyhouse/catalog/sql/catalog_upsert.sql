-- uses: catalog_current, catalog_api_ingest
WITH applied AS (
    SELECT stock_code, f.product_name, f.category, f.provider_country, f.is_active,
           f.fetched_at AS updated_at, if(c.entry_id IS NULL, 'inserted', 'updated') AS last_action
    FROM catalog_api_ingest f LEFT JOIN catalog_current c USING (stock_code)
    WHERE c.updated_at IS NULL OR f.fetched_at > c.updated_at
)
SELECT * FROM applied
UNION ALL
SELECT stock_code, product_name, category, provider_country, is_active, updated_at, 'kept'
FROM catalog_current ANTI JOIN applied USING (stock_code)

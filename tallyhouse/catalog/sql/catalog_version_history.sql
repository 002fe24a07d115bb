-- uses: catalog_entries
WITH states AS (
    SELECT DISTINCT ON (stock_code, updated_at)
           *, json_array(product_name, category, provider_country, is_active)::VARCHAR AS state
    FROM catalog_entries WHERE updated_at IS NOT NULL
    ORDER BY stock_code, updated_at, entry_id DESC
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY stock_code ORDER BY updated_at)
)
SELECT stock_code, (row_number() OVER history)::INTEGER AS version_no, product_name, category,
       provider_country, is_active, updated_at AS valid_from,
       lead(updated_at) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY stock_code ORDER BY updated_at)

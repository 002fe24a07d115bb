-- uses: catalog_entries
SELECT DISTINCT ON (stock_code) * FROM catalog_entries
ORDER BY stock_code, updated_at DESC NULLS LAST, entry_id DESC

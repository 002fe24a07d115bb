-- uses: silver_transactions, catalog_current
WITH sold AS (
    SELECT regexp_replace(stock_code, '[\t-\r\x{85}\pZ]', '', 'g') AS stock_code,
           count(*) AS lines, max(invoice_date) AS last_sold_at
    FROM silver_transactions WHERE quantity > 0 GROUP BY 1
)
SELECT stock_code,
       CASE WHEN entry_id IS NULL THEN 'not_listed'
            WHEN lines IS NULL THEN 'never_sold'
            WHEN NOT is_active AND last_sold_at > updated_at THEN 'sold_after_discontinued'
            ELSE 'ok' END AS status,
       coalesce(lines, 0) AS sale_lines, last_sold_at
FROM sold FULL JOIN catalog_current USING (stock_code)

-- uses: silver_clean_feeds
WITH sides AS (
    SELECT *, count(*) OVER (PARTITION BY source_dataset, line_key) AS lines
    FROM (SELECT *, json_array(invoice_no, stock_code, customer_id, invoice_date, quantity)::VARCHAR
                        AS line_key
          FROM silver_clean_feeds)
    QUALIFY source_row = max(source_row) OVER (PARTITION BY source_dataset, line_key)
)
SELECT e.invoice_no, e.stock_code, e.customer_id, e.invoice_date, e.quantity,
       e.lines AS ecommerce_lines, r.lines AS retail_lines, e.unit_price AS ecommerce_price,
       r.unit_price AS retail_price,
       e.description IS DISTINCT FROM r.description AS description_differs
FROM sides e JOIN sides r USING (line_key)
WHERE e.source_dataset = 'ecommerce_data' AND r.source_dataset = 'online_retail'

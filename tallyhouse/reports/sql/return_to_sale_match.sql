-- uses: silver_transactions
SELECT r.source_dataset, r.source_row, r.customer_id, r.stock_code, r.quantity,
       s.source_dataset AS sale_dataset, s.source_row AS sale_row,
       (epoch(r.invoice_date) - epoch(s.invoice_date))::BIGINT AS seconds_since_sale,
       CASE WHEN r.customer_id = -1 THEN 'guest' WHEN s.quantity IS NULL THEN 'no_sale'
            WHEN s.quantity + r.quantity < 0 THEN 'exceeds_sale' ELSE 'matched' END AS status
FROM silver_transactions r
LEFT JOIN silver_transactions s
       ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code
      AND s.invoice_date <= r.invoice_date AND s.quantity > 0 AND s.customer_id <> -1
WHERE r.quantity < 0
QUALIFY row_number() OVER (
    PARTITION BY r.source_dataset, r.source_row
    ORDER BY s.invoice_date DESC, s.source_dataset = 'online_retail' DESC, s.source_row DESC) = 1

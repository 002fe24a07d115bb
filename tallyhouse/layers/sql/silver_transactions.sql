-- uses: silver_clean_feeds
SELECT * FROM silver_clean_feeds
QUALIFY row_number() OVER (
    PARTITION BY invoice_no, stock_code, customer_id, invoice_date, quantity
    ORDER BY source_dataset = 'online_retail' DESC, source_row DESC) = 1

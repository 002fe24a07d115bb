-- uses: silver_transactions
SELECT invoice_no, stock_code, customer_id, timezone('UTC', invoice_date)::DATE AS date_id,
       invoice_date AS exact_timestamp, country, quantity, unit_price,
       unit_price::DECIMAL(38, 4) * quantity AS gross_revenue, is_return, source_dataset
FROM silver_transactions

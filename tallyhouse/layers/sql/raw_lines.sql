SELECT 'ecommerce_data' AS source_dataset, line_id AS source_row, invoiceno AS invoice_no,
       stockcode AS stock_code, description, quantity, invoicedate AS invoice_date,
       unitprice AS unit_price, customerid AS customer_id, country
FROM ecommerce_data
UNION ALL
SELECT 'online_retail', row_index, invoice, stockcode, description, quantity, invoicedate,
       price, customer_id, country
FROM online_retail

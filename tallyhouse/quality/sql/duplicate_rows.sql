-- uses: raw_lines
SELECT source_dataset, min(source_row) AS first_row, max(source_row) AS last_row,
       count(*) AS copies, invoice_no, stock_code
FROM raw_lines
GROUP BY source_dataset, invoice_no, stock_code, description, quantity, invoice_date, unit_price,
         customer_id, country
HAVING copies > 1

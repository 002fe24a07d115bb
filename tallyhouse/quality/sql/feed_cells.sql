-- Every raw value, with the number it reads as and whether typing lost it.
-- uses: raw_lines, feed_typed_lines
WITH cells AS (
    SELECT * FROM raw_lines
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
        country))
)
SELECT source_dataset, source_row, column_name, raw_value,
       CASE column_name WHEN 'quantity' THEN quantity::DECIMAL(38, 4)
                        WHEN 'unit_price' THEN unit_price
                        WHEN 'customer_id' THEN if(is_guest_customer, NULL, customer_id)
       END AS number,
       raw_value IS NOT NULL AND CASE column_name WHEN 'quantity' THEN quantity IS NULL
                                                  WHEN 'unit_price' THEN unit_price IS NULL
                                                  WHEN 'customer_id' THEN customer_id IS NULL
                                                  WHEN 'invoice_date' THEN invoice_date IS NULL
                                                  ELSE false END AS is_unreadable
FROM cells JOIN feed_typed_lines USING (source_dataset, source_row)

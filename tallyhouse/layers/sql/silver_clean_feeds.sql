-- uses: feed_typed_lines
SELECT * FROM feed_typed_lines
WHERE unit_price > 0 AND invoice_date IS NOT NULL AND customer_id IS NOT NULL

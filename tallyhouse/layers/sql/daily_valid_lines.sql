-- The valid lines of the daily feed, with their delivery, their day and their amount.
-- uses: silver_clean_feeds
SELECT v.*, dump_date, landed_at, timezone('UTC', invoice_date)::DATE AS date_id,
       coalesce(unit_price::DECIMAL(38, 4) * v.quantity, 0) AS amount
FROM silver_clean_feeds v JOIN ecommerce_data ON line_id = source_row
WHERE source_dataset = 'ecommerce_data'

-- uses: feed_names
SELECT source_dataset,
       unnest(['invoice_no', 'stock_code', 'description', 'quantity', 'invoice_date', 'unit_price',
               'customer_id', 'country']) AS column_name
FROM feed_names

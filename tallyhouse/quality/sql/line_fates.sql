-- Every typed line with what became of it and, if it is valid, the feed that won its line key.
-- uses: silver_clean_feeds, rejected_lines
SELECT source_dataset, invoice_date, coalesce(unit_price::DECIMAL(38, 4) * quantity, 0) AS amount,
       if(row_number() OVER rivals = 1, 'booked', 'duplicate') AS fate,
       first_value(source_dataset) OVER rivals AS winner
FROM silver_clean_feeds
WINDOW rivals AS (PARTITION BY invoice_no, stock_code, customer_id, invoice_date, quantity
                  ORDER BY source_dataset = 'online_retail' DESC, source_row DESC)
UNION ALL
SELECT source_dataset, invoice_date, coalesce(unit_price::DECIMAL(38, 4) * quantity, 0),
       'rejected', NULL
FROM rejected_lines

-- uses: raw_lines, rejected_lines
WITH sizes AS (SELECT source_dataset, count(*) AS lines FROM raw_lines GROUP BY source_dataset)
SELECT source_dataset, rejection_reason, count(*) AS rejected_lines,
       count(DISTINCT invoice_no) AS invoice_count, 100 * count(*) / lines AS pct_of_feed,
       min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date
FROM rejected_lines JOIN sizes USING (source_dataset)
GROUP BY source_dataset, rejection_reason, lines

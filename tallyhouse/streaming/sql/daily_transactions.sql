-- The daily feed on its own, deduplicated, with the number of lines behind each.
-- uses: daily_valid_lines
SELECT *, count(*) OVER same_line AS times_seen FROM daily_valid_lines
WINDOW same_line AS (PARTITION BY invoice_no, stock_code, customer_id, invoice_date, quantity)
QUALIFY source_row = max(source_row) OVER same_line

-- uses: silver_transactions
SELECT DISTINCT invoice_no, stock_code FROM silver_transactions
WHERE invoice_no IS NOT NULL AND quantity > 0 AND stock_code NOT IN ('NONE', '')

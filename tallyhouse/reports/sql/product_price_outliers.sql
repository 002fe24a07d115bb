-- uses: silver_transactions
WITH usual AS (
    SELECT stock_code, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual_price
    FROM silver_transactions GROUP BY stock_code HAVING count(*) >= 5
)
SELECT source_dataset, source_row, invoice_no, stock_code, unit_price, usual_price,
       if(unit_price > usual_price, 'high', 'low') AS direction
FROM silver_transactions JOIN usual USING (stock_code)
WHERE unit_price > 10 * usual_price OR 10 * unit_price < usual_price

-- uses: silver_transactions, gold_dim_products
WITH candidates AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code, description) AS lines
    FROM silver_transactions WHERE description <> ''
)
SELECT stock_code, max(c.description) AS max_description,
       first(c.description ORDER BY invoice_date DESC, invoice_no DESC NULLS LAST,
                                    c.description DESC) AS latest_description,
       first(c.description ORDER BY lines DESC, c.description) AS frequent_description,
       coalesce(max(lines), 0) AS frequent_lines
FROM gold_dim_products LEFT JOIN candidates c USING (stock_code) GROUP BY stock_code

-- uses: gold_fact_sales, gold_dim_products, gold_dim_customers
WITH checks (check_name, severity, violations) AS (
    SELECT 'product_key_repeated', 'error', count(*)
    FROM (SELECT 1 FROM gold_dim_products GROUP BY stock_code HAVING count(*) > 1)
    UNION ALL
    SELECT 'customer_key_repeated', 'error', count(*)
    FROM (SELECT 1 FROM gold_dim_customers GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'fact_key_repeated', 'error', count(*)
    FROM (SELECT 1 FROM gold_fact_sales
          GROUP BY invoice_no, stock_code, customer_id, exact_timestamp, quantity
          HAVING count(*) > 1)
    UNION ALL
    SELECT 'fact_without_product', 'error', count(*)
    FROM gold_fact_sales ANTI JOIN gold_dim_products USING (stock_code)
    UNION ALL
    SELECT 'fact_without_customer', 'error', count(*)
    FROM gold_fact_sales ANTI JOIN gold_dim_customers USING (customer_id)
    UNION ALL
    SELECT 'price_not_positive', 'error', count(*)
    FROM gold_fact_sales WHERE coalesce(unit_price, 0) <= 0
    UNION ALL
    SELECT 'revenue_missing', 'warning', count(*) FROM gold_fact_sales WHERE gross_revenue IS NULL
    UNION ALL
    SELECT 'invoice_missing', 'warning', count(*) FROM gold_fact_sales WHERE invoice_no IS NULL
    UNION ALL
    SELECT 'code_missing', 'warning', count(*) FROM gold_fact_sales WHERE stock_code IN ('NONE', '')
    UNION ALL
    SELECT 'invoice_with_several_customers', 'warning', count(*)
    FROM (SELECT 1 FROM gold_fact_sales WHERE invoice_no IS NOT NULL
          GROUP BY invoice_no HAVING count(DISTINCT customer_id) > 1)
)
SELECT *, violations = 0 AS passed FROM checks

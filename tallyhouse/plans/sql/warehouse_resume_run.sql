-- uses: rejected_lines, silver_transactions, gold_fact_sales, gold_dim_products
-- uses: gold_dim_customers, business_report_run
SELECT 'silver_rejected_log' AS table_name, 1 AS finished_in_attempt, count(*) AS row_count
FROM rejected_lines
UNION ALL SELECT 'silver_transactions', 1, count(*) FROM silver_transactions
UNION ALL SELECT 'gold_fact_sales', 1, count(*) FROM gold_fact_sales
UNION ALL SELECT 'gold_dim_products', 2, count(*) FROM gold_dim_products
UNION ALL SELECT 'gold_dim_customers', 2, count(*) FROM gold_dim_customers
UNION ALL SELECT 'business_report_run', 2, count(*) FROM business_report_run

-- uses: product_lines, gold_dim_customers
SELECT month_start, category, customer_type, count(*) AS line_count,
       count(DISTINCT stock_code) AS product_count, count(DISTINCT customer_id) AS customer_count,
       sum(amount) AS net_revenue
FROM product_lines JOIN gold_dim_customers USING (customer_id)
GROUP BY month_start, category, customer_type

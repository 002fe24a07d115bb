-- uses: gold_fact_sales, gold_dim_customers
WITH totals AS (
    SELECT customer_type, count(DISTINCT invoice_no) AS invoices, sum(gross_revenue) AS revenue,
           count_if(is_return) AS return_lines, count(*) AS lines
    FROM gold_fact_sales JOIN gold_dim_customers USING (customer_id) GROUP BY customer_type
)
SELECT customer_type, invoices AS total_transacciones, revenue AS total_revenue,
       revenue / nullif(invoices, 0) AS ticket_promedio,
       100 * return_lines / lines AS tasa_devolucion
FROM totals

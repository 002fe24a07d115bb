-- uses: gold_fact_sales
WITH countries AS (
    SELECT country, count(DISTINCT invoice_no) AS invoices, sum(gross_revenue) AS revenue
    FROM gold_fact_sales GROUP BY country
)
SELECT country, invoices AS total_transacciones, revenue / nullif(invoices, 0) AS ticket_promedio
FROM countries ORDER BY invoices DESC, country NULLS LAST LIMIT 10

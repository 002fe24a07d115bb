-- uses: product_lines
SELECT country, month_start, count(DISTINCT invoice_no) AS invoice_count,
       sum(amount) AS net_revenue,
       100 * sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY month_start), 0)
           AS pct_of_month
FROM product_lines GROUP BY country, month_start

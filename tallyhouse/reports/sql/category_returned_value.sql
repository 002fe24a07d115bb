-- uses: product_lines
SELECT category, count(DISTINCT stock_code) AS product_count,
       sum(if(is_return, 0, amount)) AS gross_sales,
       sum(if(is_return, amount, 0)) AS returned_value,
       sum(amount) AS net_revenue,
       100 * -returned_value / nullif(gross_sales, 0) AS returned_pct
FROM product_lines GROUP BY category

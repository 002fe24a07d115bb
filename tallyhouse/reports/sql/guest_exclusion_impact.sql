-- uses: product_lines
SELECT month_start, count(*) AS line_count, count(*) FILTER (customer_id = -1) AS guest_lines,
       sum(amount) AS net_revenue, sum(if(customer_id = -1, 0, amount)) AS net_without_guests,
       100 * (net_revenue - net_without_guests) / nullif(net_revenue, 0) AS lost_pct
FROM product_lines GROUP BY month_start

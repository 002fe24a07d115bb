-- uses: product_day_net
WITH months AS (
    SELECT stock_code, date_trunc('month', date_id)::DATE AS month_start,
           sum(gross_sales) AS gross_sales, sum(returned_value) AS returned_value,
           sum(net_revenue) AS net_revenue
    FROM product_day_net GROUP BY 1, 2
)
SELECT *, sum(net_revenue) OVER (PARTITION BY stock_code ORDER BY month_start) AS running_net,
       rank() OVER (PARTITION BY month_start ORDER BY net_revenue DESC) AS month_rank
FROM months

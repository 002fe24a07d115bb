-- uses: product_lines
WITH products AS (
    SELECT stock_code, sum(amount) AS net_revenue FROM product_lines GROUP BY stock_code
), ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank,
           sum(net_revenue) OVER best_first AS so_far,
           sum(greatest(net_revenue, 0)) OVER () AS earnings
    FROM products WINDOW best_first AS (ORDER BY net_revenue DESC, stock_code)
)
SELECT stock_code, net_revenue, revenue_rank,
       CASE WHEN net_revenue > 0 THEN 100 * so_far / earnings END AS cumulative_pct,
       CASE WHEN net_revenue <= 0 THEN 'C'
            WHEN so_far - net_revenue < 0.8 * earnings THEN 'A'
            WHEN so_far - net_revenue < 0.95 * earnings THEN 'B' ELSE 'C' END AS abc_class
FROM ranked

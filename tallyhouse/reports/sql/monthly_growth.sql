-- uses: product_lines
WITH calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM product_lines
), months AS (
    SELECT month_start, coalesce(sum(amount), 0) AS net, count(DISTINCT invoice_no) AS invoices
    FROM calendar LEFT JOIN product_lines USING (month_start) GROUP BY month_start
)
SELECT m.month_start, m.net AS net_revenue, m.invoices AS invoice_count,
       sum(m.net) OVER (PARTITION BY year(m.month_start) ORDER BY m.month_start) AS year_to_date,
       100 * (m.net - p.net) / nullif(abs(p.net), 0) AS revenue_mom_pct,
       100 * (m.net - y.net) / nullif(abs(y.net), 0) AS revenue_yoy_pct,
       100 * (m.invoices - y.invoices) / nullif(y.invoices, 0) AS invoices_yoy_pct
FROM months m
LEFT JOIN months p ON p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.month_start = m.month_start - INTERVAL 12 MONTH

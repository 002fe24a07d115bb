-- uses: product_lines
SELECT invoice_no, min(exact_timestamp) AS invoiced_at, max(customer_id) AS customer_id,
       min(country) AS country, count(*) AS line_count,
       count(DISTINCT stock_code) AS product_count, coalesce(sum(quantity), 0)::BIGINT AS net_units,
       sum(amount) AS net_revenue,
       CASE count(*) FILTER (is_return) WHEN 0 THEN 'sale' WHEN count(*) THEN 'return'
            ELSE 'mixed' END AS kind
FROM product_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no

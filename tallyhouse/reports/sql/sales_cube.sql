-- uses: product_lines
SELECT grouping(month_start, country, category)::INTEGER AS rolled_up, month_start, country,
       category, count(*) AS line_count, count(*) FILTER (is_return) AS return_lines,
       count(DISTINCT invoice_no) AS invoice_count, sum(amount) AS net_revenue
FROM product_lines GROUP BY CUBE (month_start, country, category) HAVING count(*) > 0

-- uses: product_lines, catalog_upsert
SELECT l.category AS keyword_category, coalesce(c.category, l.category) AS category,
       CASE WHEN c.category IS NULL THEN 'keywords'
            WHEN last_action = 'kept' THEN 'export' ELSE 'service' END AS category_source,
       count(DISTINCT l.stock_code) AS product_count, count(*) AS line_count,
       count(*) FILTER (is_return) AS return_lines,
       count(*) FILTER (NOT c.is_active) AS inactive_lines, sum(amount) AS net_revenue
FROM product_lines l
LEFT JOIN catalog_upsert c ON c.stock_code = regexp_replace(l.stock_code, '[\t-\r\x{85}\pZ]', '', 'g')
GROUP BY 1, 2, 3

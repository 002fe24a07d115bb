-- uses: product_lines
SELECT stock_code, description, regexp_matches(stock_code, '^[A-Z]') AS starts_with_letter,
       count(*) AS line_count, sum(amount) AS net_revenue
FROM product_lines WHERE NOT regexp_full_match(stock_code, '\d{5,}[A-Z]{0,2}')
GROUP BY stock_code, description

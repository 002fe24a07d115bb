-- uses: product_lines
SELECT description, sum(gross_revenue) AS revenue_neto
FROM product_lines GROUP BY description
ORDER BY revenue_neto DESC NULLS LAST, description NULLS LAST LIMIT 10

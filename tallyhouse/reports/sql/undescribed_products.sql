-- uses: product_lines
SELECT stock_code, count(*) AS veces_vendido
FROM product_lines WHERE coalesce(description, '') = '' GROUP BY stock_code
ORDER BY veces_vendido DESC, stock_code LIMIT 10

-- uses: product_lines
SELECT description, 100 * count_if(is_return) / count(*) AS tasa_devolucion
FROM product_lines GROUP BY description HAVING count(*) > 50
ORDER BY tasa_devolucion DESC, description NULLS LAST LIMIT 10

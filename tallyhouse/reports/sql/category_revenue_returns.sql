-- uses: product_lines
SELECT category, sum(gross_revenue) AS total_revenue_bruto,
       100 * count_if(is_return) / count(*) AS porcentaje_devoluciones
FROM product_lines GROUP BY category

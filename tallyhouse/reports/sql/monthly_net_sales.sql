-- uses: product_lines
SELECT year(month_start)::INTEGER AS anio, month(month_start)::INTEGER AS mes,
       sum(gross_revenue) AS ventas_netas
FROM product_lines GROUP BY month_start

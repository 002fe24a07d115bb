-- uses: monthly_net_sales, category_revenue_returns, top_products_net_revenue
-- uses: top_products_return_rate, top_countries_ticket, customer_type_behaviour
-- uses: undescribed_products
SELECT 'monthly_net_sales' AS report, printf('%04d-%02d', anio, mes) AS label,
       'ventas_netas' AS measure, ventas_netas::DOUBLE AS measure_value
FROM monthly_net_sales
UNION ALL
SELECT 'category_revenue_returns', category,
       unnest(['total_revenue_bruto', 'porcentaje_devoluciones']),
       unnest([total_revenue_bruto::DOUBLE, porcentaje_devoluciones])
FROM category_revenue_returns
UNION ALL
SELECT 'top_products_net_revenue', description, 'revenue_neto', revenue_neto
FROM top_products_net_revenue
UNION ALL
SELECT 'top_products_return_rate', description, 'tasa_devolucion', tasa_devolucion
FROM top_products_return_rate
UNION ALL
SELECT 'top_countries_ticket', country, unnest(['total_transacciones', 'ticket_promedio']),
       unnest([total_transacciones::DOUBLE, ticket_promedio])
FROM top_countries_ticket
UNION ALL
SELECT 'customer_type_behaviour', customer_type,
       unnest(['total_transacciones', 'total_revenue', 'ticket_promedio', 'tasa_devolucion']),
       unnest([total_transacciones::DOUBLE, total_revenue, ticket_promedio, tasa_devolucion])
FROM customer_type_behaviour
UNION ALL
SELECT 'undescribed_products', stock_code, 'veces_vendido', veces_vendido
FROM undescribed_products

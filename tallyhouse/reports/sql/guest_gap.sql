-- uses: customer_type_behaviour
WITH sides AS (
    SELECT any_value(b) FILTER (customer_type = 'Guest') AS guest,
           any_value(b) FILTER (customer_type = 'Registered') AS registered
    FROM customer_type_behaviour b
)
SELECT coalesce(guest.total_revenue, 0) AS guest_revenue,
       coalesce(registered.total_revenue, 0) AS registered_revenue,
       100 * guest_revenue / nullif(guest_revenue + registered_revenue, 0) AS guest_revenue_pct,
       guest.tasa_devolucion - registered.tasa_devolucion AS return_rate_gap,
       guest.ticket_promedio - registered.ticket_promedio AS ticket_gap
FROM sides

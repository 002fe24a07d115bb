-- uses: rejected_lines, daily_valid_lines
SELECT timezone('UTC', date_trunc('day', timezone('UTC', e.landed_at))) AS window_start,
       count(*) AS line_count,
       count(*) FILTER (rejection_reason LIKE 'Precio%') AS price_rejects,
       count(*) FILTER (rejection_reason LIKE 'Fecha%') AS date_rejects,
       count(*) FILTER (rejection_reason LIKE 'Cliente%') AS customer_rejects,
       count(*) FILTER (v.dump_date > v.date_id) AS late_lines,
       100 * count(rejection_reason) / count(*) AS reject_pct,
       20 * count(rejection_reason) > count(*) AS alert
FROM ecommerce_data e
LEFT JOIN rejected_lines r ON r.source_row = line_id AND r.source_dataset = 'ecommerce_data'
LEFT JOIN daily_valid_lines v ON v.source_row = line_id
GROUP BY 1

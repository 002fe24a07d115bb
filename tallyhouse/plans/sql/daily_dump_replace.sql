-- uses: daily_valid_lines
WITH days AS (
    SELECT dump_date, count(DISTINCT landed_at) AS deliveries, max(landed_at) AS landed_at
    FROM ecommerce_data GROUP BY dump_date
)
SELECT days.dump_date, deliveries, days.landed_at, count(source_row) AS valid_lines,
       count(*) - count(source_row) AS rejected_lines, coalesce(sum(amount), 0) AS net_revenue
FROM days JOIN ecommerce_data USING (dump_date, landed_at)
LEFT JOIN daily_valid_lines ON source_row = line_id
GROUP BY 1, 2, 3

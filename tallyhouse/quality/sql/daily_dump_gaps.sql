WITH latest AS (
    SELECT dump_date, count(*) AS lines FROM ecommerce_data GROUP BY dump_date, landed_at
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY dump_date)
), calendar AS (
    SELECT unnest(generate_series(min(dump_date), max(dump_date), INTERVAL 1 DAY))::DATE AS day
    FROM latest
), days AS (
    SELECT day AS dump_date,
           coalesce((SELECT lines FROM latest WHERE latest.dump_date = day), 0) AS line_count,
           (SELECT avg(lines) FROM latest WHERE day - latest.dump_date IN (7, 14, 21, 28))
               AS usual_lines
    FROM calendar
)
SELECT *, CASE WHEN line_count = 0 THEN 'missing' WHEN 2 * line_count < usual_lines THEN 'low'
               ELSE 'ok' END AS status
FROM days

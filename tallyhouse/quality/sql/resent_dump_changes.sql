-- uses: raw_lines, daily_valid_lines
WITH lines AS (
    SELECT e.dump_date, e.landed_at, r.* EXCLUDE (source_dataset, source_row),
           coalesce(amount, 0) AS amount
    FROM ecommerce_data e
    JOIN raw_lines r ON r.source_dataset = 'ecommerce_data' AND r.source_row = line_id
    LEFT JOIN daily_valid_lines v ON v.source_row = line_id
), deliveries AS (
    SELECT DISTINCT dump_date, landed_at FROM lines
), resendings AS (
    SELECT dump_date, max(earlier.landed_at) AS sent_at, later.landed_at AS resent_at
    FROM deliveries earlier JOIN deliveries later USING (dump_date)
    WHERE earlier.landed_at < later.landed_at GROUP BY ALL
), old_lines AS (
    SELECT * EXCLUDE (landed_at) FROM resendings JOIN lines USING (dump_date)
    WHERE landed_at = sent_at
), new_lines AS (
    SELECT * EXCLUDE (landed_at) FROM resendings JOIN lines USING (dump_date)
    WHERE landed_at = resent_at
), changes AS (
    SELECT *, 'added' AS change FROM (FROM new_lines EXCEPT ALL FROM old_lines)
    UNION ALL
    SELECT * REPLACE (-amount AS amount), 'dropped' FROM (FROM old_lines EXCEPT ALL FROM new_lines)
)
SELECT * EXCLUDE (amount), count(*) AS copies, sum(amount) AS revenue_change
FROM changes GROUP BY ALL

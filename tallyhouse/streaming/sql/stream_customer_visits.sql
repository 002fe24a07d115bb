-- uses: daily_transactions
WITH paused AS (
    SELECT *, epoch(invoice_date) - lag(epoch(invoice_date)) OVER (
                  PARTITION BY customer_id ORDER BY invoice_date) AS pause
    FROM daily_transactions WHERE customer_id <> -1
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (
                  PARTITION BY customer_id ORDER BY invoice_date) AS visit
    FROM paused
)
SELECT customer_id, min(invoice_date) AS visit_start, max(invoice_date) AS visit_end,
       count(*) AS line_count, count(DISTINCT invoice_no) AS invoice_count,
       coalesce(sum(quantity), 0)::BIGINT AS net_units
FROM numbered GROUP BY customer_id, visit

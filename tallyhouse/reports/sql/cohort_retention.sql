-- uses: product_lines
WITH purchases AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM product_lines WHERE quantity > 0 AND customer_id <> -1
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       100 * count(DISTINCT customer_id) / cohort_size AS retention_pct, sum(amount) AS gross_sales
FROM purchases JOIN cohorts USING (cohort_month) GROUP BY cohort_month, month_start, cohort_size

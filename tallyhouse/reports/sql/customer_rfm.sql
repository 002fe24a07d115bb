-- uses: product_lines
WITH customers AS (
    SELECT customer_id,
           ((SELECT max(date_id) FROM product_lines) - max(date_id) FILTER (quantity > 0))::INTEGER
               AS recency_days,
           count(DISTINCT invoice_no) FILTER (quantity > 0) AS frequency, sum(amount) AS monetary
    FROM product_lines WHERE customer_id <> -1 GROUP BY customer_id HAVING bool_or(quantity > 0)
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM customers

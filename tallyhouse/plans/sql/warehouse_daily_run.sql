-- Each run's tables as a full build from the rows loaded so far would give them.
-- uses: feed_typed_lines
WITH newest AS (
    SELECT DISTINCT dump_date FROM ecommerce_data ORDER BY dump_date DESC LIMIT 3
), runs AS (
    SELECT (row_number() OVER (ORDER BY dump_date NULLS FIRST) - 1)::INTEGER AS run_no, dump_date
    FROM (FROM newest UNION ALL (FROM newest ORDER BY 1 DESC LIMIT 1) UNION ALL SELECT NULL)
), loaded AS (
    SELECT run_no, t.*,
           (unit_price > 0 AND invoice_date IS NOT NULL AND customer_id IS NOT NULL) IS TRUE AS is_valid
    FROM runs, feed_typed_lines t
    LEFT JOIN (SELECT line_id, dump_date AS due FROM ecommerce_data SEMI JOIN newest USING (dump_date))
           ON source_dataset = 'ecommerce_data' AND source_row = line_id
    WHERE due IS NULL OR due <= dump_date
), lines AS (
    SELECT *, timezone('UTC', invoice_date)::DATE AS date_id,
           unit_price::DECIMAL(38, 4) * quantity AS amount
    FROM loaded WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY run_no, invoice_no, stock_code, customer_id, invoice_date, quantity
        ORDER BY source_dataset = 'online_retail' DESC, source_row DESC) = 1
), figures (run_no, table_name, row_count, revenue) AS (
    SELECT run_no, 'silver_rejected_log', count(*), NULL FROM loaded WHERE NOT is_valid GROUP BY 1
    UNION ALL
    SELECT run_no, 'silver_transactions', count(*), NULL FROM lines GROUP BY 1
    UNION ALL
    SELECT run_no, 'gold_fact_sales', count(*), sum(amount) FROM lines GROUP BY 1
    UNION ALL
    SELECT run_no, 'gold_dim_products', count(DISTINCT stock_code), NULL FROM lines GROUP BY 1
    UNION ALL
    SELECT run_no, 'gold_dim_customers', count(DISTINCT (customer_id, is_guest_customer)), NULL
    FROM lines GROUP BY 1
    UNION ALL
    SELECT run_no, 'product_day_net', count(DISTINCT (stock_code, date_id)), sum(amount)
    FROM lines GROUP BY 1
    UNION ALL
    SELECT run_no, 'sales_returns_split', count(DISTINCT date_id), sum(amount) FROM lines GROUP BY 1
    UNION ALL
    SELECT run_no, if(is_return, 'return_lines', 'sale_lines'), count(*), sum(amount)
    FROM lines GROUP BY 1, 2
), stored (table_name, if_empty) AS (
    VALUES ('silver_rejected_log', NULL), ('silver_transactions', NULL), ('gold_fact_sales', 0),
           ('gold_dim_products', NULL), ('gold_dim_customers', NULL), ('product_day_net', 0),
           ('sales_returns_split', 0), ('sale_lines', 0), ('return_lines', 0)
)
SELECT run_no, table_name, dump_date, coalesce(row_count, 0) AS row_count,
       coalesce(revenue, if_empty) AS revenue
FROM (FROM runs, stored) LEFT JOIN figures USING (run_no, table_name)

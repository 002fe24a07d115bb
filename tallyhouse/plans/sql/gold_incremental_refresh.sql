-- uses: silver_clean_feeds, product_lines
WITH new_rows AS (
    SELECT 'ecommerce_data' AS source_dataset, line_id AS source_row FROM ecommerce_data
    QUALIFY dump_date > max(dump_date) OVER () - 30
), old_lines AS (
    SELECT * FROM silver_clean_feeds ANTI JOIN new_rows USING (source_dataset, source_row)
    QUALIFY row_number() OVER (
        PARTITION BY invoice_no, stock_code, customer_id, invoice_date, quantity
        ORDER BY source_dataset = 'online_retail' DESC, source_row DESC) = 1
), old_products AS (
    SELECT stock_code, max(description) AS old_description, count(*) AS old_count,
           sum(unit_price::DECIMAL(38, 4) * quantity) AS old_revenue
    FROM old_lines GROUP BY stock_code
)
SELECT stock_code, description, category,
       CASE WHEN old_count IS NULL THEN 'inserted'
            WHEN description IS DISTINCT FROM old_description THEN 'updated'
            ELSE 'unchanged' END AS dimension_change,
       count(*) - coalesce(old_count, 0) AS lines_added,
       sum(amount) - coalesce(old_revenue, 0) AS revenue_change
FROM product_lines LEFT JOIN old_products USING (stock_code)
GROUP BY stock_code, description, category, old_description, old_count, old_revenue

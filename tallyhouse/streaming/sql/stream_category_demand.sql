-- uses: daily_transactions, catalog_current
WITH placed AS (
    SELECT date_id - unnest([0, 1, 2, 3, 4, 5, 6]) AS first_day, category, quantity
    FROM daily_transactions t
    LEFT JOIN catalog_current c
           ON c.stock_code = regexp_replace(t.stock_code, '[\t-\r\x{85}\pZ]', '', 'g')
)
SELECT timezone('UTC', first_day::TIMESTAMP) AS window_start,
       coalesce(category, 'Sin categoría') AS category, count(*) AS line_count,
       sum(if(quantity > 0, quantity, 0))::BIGINT AS units_sold,
       sum(if(quantity < 0, -quantity, 0))::BIGINT AS units_returned
FROM placed GROUP BY 1, 2

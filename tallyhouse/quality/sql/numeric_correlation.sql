-- uses: feed_columns, feed_cells
WITH numeric_columns AS (
    SELECT * FROM feed_columns WHERE column_name IN ('quantity', 'unit_price', 'customer_id')
), matrix AS (
    SELECT source_dataset, a.column_name AS column_a, b.column_name AS column_b
    FROM numeric_columns a JOIN numeric_columns b USING (source_dataset)
), pairs AS (
    SELECT source_dataset, a.column_name AS column_a, b.column_name AS column_b,
           a.number AS x, b.number AS y
    FROM feed_cells a JOIN feed_cells b USING (source_dataset, source_row)
    WHERE a.number IS NOT NULL AND b.number IS NOT NULL
)
SELECT source_dataset, column_a, column_b, count(x) AS pair_count,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM matrix LEFT JOIN pairs USING (source_dataset, column_a, column_b)
GROUP BY source_dataset, column_a, column_b

-- uses: feed_columns, feed_cells
WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY source_dataset, column_name, raw_value) AS copies
    FROM feed_cells
)
SELECT source_dataset, column_name, count(source_row) - count(raw_value) AS null_count,
       count(DISTINCT raw_value) AS distinct_count,
       count(raw_value) FILTER (copies = 1) AS single_count,
       min(length(raw_value))::INTEGER AS min_length, max(length(raw_value))::INTEGER AS max_length,
       avg(length(raw_value)) AS mean_length, min(raw_value) AS min_text,
       max(raw_value) AS max_text, count(*) FILTER (is_unreadable) AS unreadable_count,
       CASE WHEN column_name IN ('quantity', 'unit_price') THEN count(*) FILTER (number = 0) END
           AS zero_count,
       CASE WHEN column_name IN ('quantity', 'unit_price') THEN count(*) FILTER (number < 0) END
           AS negative_count
FROM feed_columns LEFT JOIN cells USING (source_dataset, column_name)
GROUP BY source_dataset, column_name

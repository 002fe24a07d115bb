-- uses: feed_cells
WITH counted AS (
    SELECT source_dataset, column_name, raw_value, count(*) AS value_count,
           sum(count(*)) OVER (PARTITION BY source_dataset, column_name) AS lines
    FROM feed_cells GROUP BY source_dataset, column_name, raw_value
)
SELECT source_dataset, column_name,
       (row_number() OVER (PARTITION BY source_dataset, column_name
                           ORDER BY value_count DESC, raw_value))::INTEGER AS value_rank,
       raw_value, value_count, 100 * value_count / lines AS pct_of_rows
FROM counted WHERE raw_value IS NOT NULL QUALIFY value_rank <= 10

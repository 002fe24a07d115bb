-- uses: feed_columns, feed_cells
WITH figures AS (
    SELECT source_dataset, column_name, count(source_row) AS lines, count(raw_value) AS filled,
           [count(number), avg(number), stddev_samp(number), min(number), max(number),
            quantile_cont(number::DOUBLE, 0.25), quantile_cont(number::DOUBLE, 0.5),
            quantile_cont(number::DOUBLE, 0.75)] AS summary
    FROM feed_columns LEFT JOIN feed_cells USING (source_dataset, column_name)
    GROUP BY source_dataset, column_name
)
SELECT source_dataset, column_name,
       unnest(['count', 'mean', 'std', 'min', 'max', '25%', '50%', '75%']) AS metric,
       unnest(summary) AS metric_value
FROM figures WHERE column_name IN ('quantity', 'unit_price', 'customer_id')
UNION ALL
SELECT source_dataset, '*', unnest(['rows', 'columns']), unnest([lines, 8])
FROM figures WHERE column_name = 'country'
UNION ALL
SELECT source_dataset, column_name, 'null_pct', 100 * (lines - filled) / lines
FROM figures WHERE filled < lines

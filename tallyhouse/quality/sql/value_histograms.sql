-- uses: feed_cells
SELECT source_dataset, column_name, sign(number)::INTEGER AS value_sign,
       CASE WHEN number = 0 THEN 0
            ELSE len([k FOR k IN range(0, 14) IF (10 ** k)::BIGINT <= abs(number) * 10000]) - 5
       END::INTEGER AS magnitude,
       count(*) AS value_count, min(number)::DECIMAL(18, 4) AS min_value,
       max(number)::DECIMAL(18, 4) AS max_value
FROM feed_cells WHERE column_name IN ('quantity', 'unit_price') AND number IS NOT NULL
GROUP BY 1, 2, 3, 4

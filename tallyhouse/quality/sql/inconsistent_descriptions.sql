-- uses: raw_lines, feed_typed_lines
SELECT t.stock_code, count(DISTINCT r.description) AS raw_spellings,
       count(DISTINCT t.description) AS clean_spellings, count(*) AS line_count,
       count(DISTINCT t.description) = 1 AS resolved
FROM feed_typed_lines t JOIN raw_lines r USING (source_dataset, source_row)
WHERE t.description <> '' GROUP BY t.stock_code HAVING raw_spellings > 1

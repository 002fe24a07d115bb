-- uses: feed_cells
WITH stripped AS (
    SELECT source_dataset, column_name,
           regexp_replace(raw_value, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS text
    FROM feed_cells
), counted AS (
    SELECT source_dataset, column_name,
           CASE WHEN text IS NULL THEN 1
                WHEN text = '' THEN 2
                WHEN regexp_full_match(text, '-?\d+') THEN 3
                WHEN regexp_full_match(text, '-?\d+\.\d+') THEN 4
                WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4} \d\d?:\d\d|\d{4}-\d\d-\d\d'
                         || '( \d\d:\d\d:\d\d|T\d\d:\d\d:\d\d(Z|[+-](0\d|1[0-8]):[0-5]\d))')
                     AND NOT regexp_matches(text, '^0000|/0000')
                     AND try_strptime(replace(left(text, 19), 'T', ' '),
                                      ['%m/%d/%Y %H:%M', '%Y-%m-%d %H:%M:%S']) IS NOT NULL THEN 5
                ELSE 6 END AS kind,
           count(*) AS value_count
    FROM stripped GROUP BY ALL
)
SELECT source_dataset, column_name,
       ['null', 'blank', 'integer', 'decimal', 'timestamp', 'text'][kind] AS value_type,
       value_count,
       kind > 2 AND row_number() OVER (PARTITION BY source_dataset, column_name, kind > 2
                                       ORDER BY value_count DESC, kind) = 1 AS is_main_type
FROM counted

-- uses: raw_lines
WITH stripped AS (
    SELECT source_dataset, source_row, invoice_no, country,
           regexp_replace(
               COLUMNS(['stock_code', 'description', 'quantity', 'invoice_date', 'unit_price',
                        'customer_id']),
               '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
    FROM raw_lines
), typed AS (
    SELECT source_dataset, source_row, invoice_no,
           -- DuckDB maps case letter by letter, so the sharp s is expanded by hand.
           coalesce(upper(replace(stock_code, 'ß', 'SS')), 'NONE') AS stock_code,
           upper(replace(description, 'ß', 'SS')) AS description,
           CASE WHEN regexp_full_match(quantity, '-?\d{1,9}(\.0+)?')
                THEN TRY_CAST(split_part(quantity, '.', 1) AS INTEGER) END AS quantity,
           timezone('UTC', CASE
               WHEN regexp_matches(invoice_date, '^0000|/0000') THEN NULL
               WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
               THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
               WHEN regexp_full_match(invoice_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
               THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
               WHEN regexp_full_match(invoice_date,
                                      '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-](0\d|1[0-8]):[0-5]\d)')
               THEN timezone('UTC', try_strptime(replace(invoice_date, 'Z', '+00:00'),
                                                 '%Y-%m-%dT%H:%M:%S%z'))
           END) AS invoice_date,
           CASE WHEN regexp_full_match(unit_price, '-?\d{1,9}(\.\d+)?')
                THEN TRY_CAST(unit_price AS DECIMAL(18, 4)) END AS unit_price,
           CASE WHEN coalesce(customer_id, '') = '' THEN -1
                WHEN regexp_full_match(customer_id, '-?\d{1,18}(\.0+)?')
                THEN TRY_CAST(split_part(customer_id, '.', 1) AS BIGINT) END AS customer_id,
           country,
           coalesce(stripped.customer_id, '') = '' AS is_guest_customer
    FROM stripped
)
SELECT *, coalesce(quantity <= 0, false) AS is_return FROM typed

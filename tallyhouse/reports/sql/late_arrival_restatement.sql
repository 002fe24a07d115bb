-- uses: daily_valid_lines
WITH keys AS (
    SELECT date_trunc('month', date_id)::DATE AS month_start, quantity,
           first(unit_price::DECIMAL(38, 4) ORDER BY source_row DESC) AS final_price,
           first(unit_price::DECIMAL(38, 4) ORDER BY source_row DESC)
               FILTER (dump_date <= last_day(date_id)) AS closing_price
    FROM daily_valid_lines
    GROUP BY invoice_no, stock_code, customer_id, invoice_date, quantity, date_id
)
SELECT month_start, coalesce(sum(closing_price * quantity), 0) AS closing_net,
       coalesce(sum(final_price * quantity), 0) AS final_net,
       final_net - closing_net AS restatement, count(*) - count(closing_price) AS late_lines,
       count(*) FILTER (closing_price <> final_price) AS repriced_lines
FROM keys GROUP BY month_start

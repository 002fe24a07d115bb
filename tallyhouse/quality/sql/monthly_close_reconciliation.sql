-- uses: line_fates
SELECT source_dataset, date_trunc('month', timezone('UTC', invoice_date))::DATE AS month_start,
       count(*) AS raw_lines, sum(amount) AS raw_amount,
       count(*) FILTER (fate = 'rejected') AS rejected_lines,
       sum(if(fate = 'rejected', amount, 0)) AS rejected_amount,
       count(*) FILTER (fate = 'duplicate') AS duplicate_lines,
       sum(if(fate = 'duplicate', amount, 0)) AS duplicate_amount,
       count(*) FILTER (fate = 'booked') AS booked_lines,
       sum(if(fate = 'booked', amount, 0)) AS booked_amount
FROM line_fates GROUP BY 1, 2

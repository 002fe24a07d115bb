-- uses: daily_transactions
SELECT stock_code, date_id, count(*) AS line_count, sum(if(is_return, 0, amount)) AS gross_sales,
       sum(if(is_return, amount, 0)) AS returned_value, sum(amount) AS net_revenue
FROM daily_transactions GROUP BY stock_code, date_id

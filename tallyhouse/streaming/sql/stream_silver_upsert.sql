-- uses: daily_transactions
SELECT * EXCLUDE (dump_date, landed_at, date_id, amount) FROM daily_transactions

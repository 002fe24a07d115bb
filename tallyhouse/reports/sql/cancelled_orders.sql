-- A return closes the latest sale from which on sales and returns of its size balance.
-- uses: silver_transactions
WITH lines AS (
    SELECT *, abs(quantity) AS units, row_number() OVER in_turn AS turn,
           sum(sign(quantity)) OVER in_turn AS balance
    FROM silver_transactions WHERE customer_id <> -1 AND quantity <> 0
    WINDOW in_turn AS (
        PARTITION BY customer_id, stock_code, abs(quantity)
        ORDER BY invoice_date, quantity DESC, source_dataset = 'online_retail', source_row)
), pairs AS (
    SELECT s.source_dataset, s.source_row, s.invoice_no, customer_id, stock_code, s.quantity,
           s.unit_price::DECIMAL(38, 4) * s.quantity AS cancelled_value,
           r.invoice_no AS credit_note,
           (epoch(r.invoice_date) - epoch(s.invoice_date))::BIGINT AS seconds_since_sale
    FROM lines r JOIN lines s USING (customer_id, stock_code, units)
    WHERE r.quantity < 0 AND s.quantity > 0 AND s.turn < r.turn AND s.balance = r.balance + 1
    QUALIFY s.turn = max(s.turn) OVER (PARTITION BY r.source_dataset, r.source_row)
)
SELECT * FROM pairs WHERE seconds_since_sale <= 24 * 3600

-- uses: silver_transactions
SELECT customer_id, is_guest_customer, if(is_guest_customer, 'Guest', 'Registered') AS customer_type
FROM silver_transactions GROUP BY customer_id, is_guest_customer

-- The payments sink after the whole feed: each payment id once, columns unchanged.
SELECT DISTINCT id, invoice_id, customer_id, amount, payment_method, status,
       processed_at AT TIME ZONE 'UTC' AS processed_at
FROM payments

-- Invoices whose status or amount disagrees with their collected payments.
WITH ok AS (
    SELECT invoice_id, sum(amount) AS collected, count(*) AS successes
    FROM (SELECT DISTINCT id, invoice_id, amount, status FROM payments)
    WHERE status IN ('succeeded', 'refunded')
    GROUP BY invoice_id
),
j AS (
    SELECT i.id AS invoice_id, i.status, i.amount,
           coalesce(o.successes, 0) AS n, CAST(coalesce(o.collected, 0) AS DECIMAL(20, 2)) AS collected
    FROM invoices i LEFT JOIN ok o ON o.invoice_id = i.id
)
SELECT invoice_id, 'paid_without_payment' AS issue, amount, collected FROM j WHERE status = 'paid' AND n = 0
UNION ALL
SELECT invoice_id, 'payment_on_unpaid', amount, collected FROM j WHERE status = 'unpaid' AND n > 0
UNION ALL
SELECT invoice_id, 'amount_mismatch', amount, collected FROM j
WHERE n > 0 AND (amount IS NULL OR collected <> amount)

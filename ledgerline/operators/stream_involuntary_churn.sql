-- Invoices without a success within 12 days of their earliest failed payment, with any later success.
WITH p AS (
    SELECT DISTINCT id, invoice_id, customer_id, status, processed_at AT TIME ZONE 'UTC' AS t FROM payments
),
failed AS (
    SELECT invoice_id, min(t) AS first_failed_at, arg_min(customer_id, (t, id)) AS customer_id
    FROM p WHERE status = 'failed' AND invoice_id IS NOT NULL GROUP BY invoice_id
)
SELECT invoice_id, customer_id, first_failed_at, first_failed_at + INTERVAL 12 DAY AS flagged_at,
       (SELECT min(t) FROM p WHERE p.invoice_id = failed.invoice_id AND status IN ('succeeded', 'refunded')) AS recovered_at
FROM failed
WHERE first_failed_at + INTERVAL 12 DAY <= TIMESTAMP '2026-01-01'
  AND NOT EXISTS (
      SELECT 1 FROM p WHERE p.invoice_id = failed.invoice_id AND status IN ('succeeded', 'refunded')
        AND t <= first_failed_at + INTERVAL 12 DAY)

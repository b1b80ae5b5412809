-- One alert per invoice at its second failed attempt when no success came earlier.
WITH a AS (
    SELECT DISTINCT id, invoice_id, customer_id, status, processed_at FROM payments
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY processed_at, id) AS k
    FROM a WHERE status = 'failed'
),
second AS (
    SELECT invoice_id, customer_id, processed_at FROM ordered WHERE k = 2
),
totals AS (
    SELECT invoice_id, count(*) AS failed FROM a WHERE status = 'failed' GROUP BY invoice_id
)
SELECT s.invoice_id, s.customer_id, s.processed_at AT TIME ZONE 'UTC' AS alerted_at,
       CAST(t.failed AS BIGINT) AS failed_attempts
FROM second s JOIN totals t ON t.invoice_id = s.invoice_id
WHERE NOT EXISTS (
    SELECT 1 FROM a x WHERE x.invoice_id = s.invoice_id AND x.status IN ('succeeded', 'refunded')
      AND x.processed_at < s.processed_at
)

-- Invoice outcomes from payment attempts (each payment id once).
WITH att AS (
    SELECT invoice_id,
           count(*) AS attempts,
           min(processed_at) AS first_at,
           min(processed_at) FILTER (WHERE status IN ('succeeded', 'refunded')) AS first_ok
    FROM (SELECT DISTINCT id, invoice_id, status, processed_at FROM payments)
    GROUP BY invoice_id
),
o AS (
    SELECT i.id AS invoice_id,
           coalesce(a.attempts, 0) AS attempts,
           CASE WHEN i.status = 'void' THEN 'void'
                WHEN a.attempts IS NULL THEN 'open'
                WHEN a.first_ok = a.first_at THEN 'paid_first_attempt'
                WHEN a.first_ok IS NOT NULL THEN 'paid_on_retry'
                ELSE 'retries_exhausted' END AS outcome,
           a.first_ok
    FROM invoices i LEFT JOIN att a ON a.invoice_id = i.id
)
SELECT
    invoice_id,
    CAST(attempts AS BIGINT) AS attempts,
    outcome,
    CASE WHEN outcome LIKE 'paid%' THEN 'paid' WHEN outcome = 'void' THEN 'void' ELSE 'unpaid' END AS status,
    CASE WHEN outcome LIKE 'paid%' THEN first_ok AT TIME ZONE 'UTC' END AS paid_at
FROM o

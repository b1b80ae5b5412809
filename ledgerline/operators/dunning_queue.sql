-- Unpaid invoices with failed attempts and no success, with age in whole days.
WITH a AS (
    SELECT invoice_id,
           count(*) FILTER (WHERE status = 'failed') AS failed,
           count(*) FILTER (WHERE status IN ('succeeded', 'refunded')) AS ok,
           max(processed_at) AS last_at
    FROM (SELECT DISTINCT id, invoice_id, status, processed_at FROM payments)
    GROUP BY invoice_id
)
SELECT
    i.id AS invoice_id,
    i.customer_id,
    c.country,
    i.amount,
    CAST(a.failed AS BIGINT) AS failed_attempts,
    a.last_at AT TIME ZONE 'UTC' AS last_attempt_at,
    CAST((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(CAST(i.period_start AS TIMESTAMP))) // 86400000000 AS BIGINT)
        AS days_overdue
FROM invoices i
JOIN a ON a.invoice_id = i.id
LEFT JOIN customers c ON c.id = i.customer_id
WHERE i.status = 'unpaid' AND a.failed > 0 AND a.ok = 0

-- Unpaid invoices issued by 2026-01-01 by whole days from issue date to that day
-- (each invoice id once): count, distinct customers, amount outstanding.
WITH i AS (
    SELECT DISTINCT id, customer_id, amount, status, created_at FROM invoices
    WHERE status = 'unpaid' AND created_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
),
aged AS (
    SELECT customer_id, amount,
           DATE '2026-01-01' - CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS age
    FROM i
)
SELECT
    CASE WHEN age >= 91 THEN '91+' WHEN age >= 61 THEN '61-90' WHEN age >= 31 THEN '31-60' ELSE '0-30' END AS bucket,
    CAST(CASE WHEN age >= 91 THEN 91 WHEN age >= 61 THEN 61 WHEN age >= 31 THEN 31 ELSE 0 END AS INTEGER) AS from_days,
    CAST(count(*) AS BIGINT) AS invoices,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(20, 2)) AS amount
FROM aged
GROUP BY ALL
ORDER BY from_days

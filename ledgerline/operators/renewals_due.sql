-- Active annual subscriptions renewing (every 365 days) within 30 days after now.
WITH s AS (
    SELECT x.id, x.customer_id, x.started_at, x.cancelled_at, p.price_annual,
           epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(x.started_at) AS span
    FROM subscriptions x JOIN plans p ON p.id = x.plan_id
    WHERE x.billing_cycle = 'annual' AND x.status = 'active'
),
k AS (
    SELECT *, greatest(1, CASE WHEN span <= 0 THEN 1 ELSE (span + 365 * 86400000000 - 1) // (365 * 86400000000) END) AS k
    FROM s
),
r AS (
    SELECT *, started_at + to_days(CAST(k * 365 AS INTEGER)) AS renewal_at FROM k
)
SELECT id AS subscription_id, customer_id, renewal_at AT TIME ZONE 'UTC' AS renewal_at,
       CAST(k AS INTEGER) AS renewal_number, CAST(price_annual AS DECIMAL(10, 2)) AS amount
FROM r
WHERE renewal_at < TIMESTAMPTZ '2026-01-31 00:00:00+00'
  AND (cancelled_at IS NULL OR cancelled_at > renewal_at)

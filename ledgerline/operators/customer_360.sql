-- One profile row per customer.
WITH s AS (
    SELECT x.customer_id,
           count(*) AS subscriptions,
           count(*) FILTER (WHERE x.status = 'active') AS active_subscriptions,
           sum(CASE WHEN x.status = 'active' AND p.id IS NOT NULL THEN
                   CAST(CASE WHEN x.billing_cycle = 'annual' THEN p.price_annual ELSE p.price_monthly * 12 END * 100 AS HUGEINT)
               END) AS active_c,
           min(x.started_at) AS first_started_at,
           max(x.cancelled_at) FILTER (WHERE x.cancelled_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00') AS last_cancelled_at
    FROM subscriptions x LEFT JOIN plans p ON p.id = x.plan_id
    GROUP BY x.customer_id
),
pay AS (
    SELECT customer_id,
           sum(amount) FILTER (WHERE status = 'succeeded') AS collected,
           sum(amount) FILTER (WHERE status = 'refunded') AS refunded,
           count(*) FILTER (WHERE status = 'failed') AS failed_attempts
    FROM (SELECT DISTINCT id, customer_id, amount, status FROM payments)
    GROUP BY customer_id
)
SELECT
    c.id AS customer_id, c.name, c.email, c.country,
    CAST(coalesce(s.subscriptions, 0) AS BIGINT) AS subscriptions,
    CAST(coalesce(s.active_subscriptions, 0) AS BIGINT) AS active_subscriptions,
    CAST(CAST(coalesce((2 * s.active_c + 12) // 24, 0) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS mrr,
    CAST(coalesce(pay.collected, 0) AS DECIMAL(20, 2)) AS collected,
    CAST(coalesce(pay.refunded, 0) AS DECIMAL(20, 2)) AS refunded,
    CAST(coalesce(pay.failed_attempts, 0) AS BIGINT) AS failed_attempts,
    s.first_started_at AT TIME ZONE 'UTC' AS first_started_at,
    s.last_cancelled_at AT TIME ZONE 'UTC' AS last_cancelled_at
FROM customers c
LEFT JOIN s ON s.customer_id = c.id
LEFT JOIN pay ON pay.customer_id = c.id

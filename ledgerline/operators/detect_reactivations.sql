-- Subscriptions starting after another subscription of the same customer was cancelled.
WITH pairs AS (
    SELECT s.id, s.customer_id, s.plan_id, s.started_at, max(p.cancelled_at) AS last_cancelled_at
    FROM subscriptions s
    JOIN subscriptions p
      ON p.customer_id = s.customer_id AND p.id <> s.id
     AND p.cancelled_at IS NOT NULL
     AND p.cancelled_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
     AND p.cancelled_at <= s.started_at
    GROUP BY s.id, s.customer_id, s.plan_id, s.started_at
)
SELECT
    id AS subscription_id,
    customer_id,
    plan_id,
    started_at AT TIME ZONE 'UTC' AS reactivated_at,
    last_cancelled_at AT TIME ZONE 'UTC' AS last_cancelled_at,
    CAST((epoch_us(started_at) - epoch_us(last_cancelled_at)) // 86400000000 AS BIGINT) AS gap_days
FROM pairs

-- Status agreeing with the cancellation date as seen at 2026-01-01 00:00 UTC.
SELECT
    id, customer_id, plan_id,
    CASE WHEN cancelled_at > TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN 'active'
         WHEN cancelled_at IS NOT NULL THEN 'cancelled'
         ELSE status END AS status,
    billing_cycle,
    started_at AT TIME ZONE 'UTC' AS started_at,
    CASE WHEN cancelled_at > TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN NULL
         ELSE cancelled_at AT TIME ZONE 'UTC' END AS cancelled_at,
    trial_ends_at AT TIME ZONE 'UTC' AS trial_ends_at
FROM subscriptions

-- Subscriptions carrying the new plan of their latest change (ties: greatest change id).
WITH c AS (
    SELECT DISTINCT id, subscription_id, new_plan_id, changed_at FROM plan_changes
),
latest AS (
    SELECT subscription_id, arg_max(new_plan_id, (changed_at, id)) AS plan_id FROM c GROUP BY subscription_id
)
SELECT s.id, s.customer_id, coalesce(l.plan_id, s.plan_id) AS plan_id, s.status, s.billing_cycle,
       s.started_at AT TIME ZONE 'UTC' AS started_at,
       s.cancelled_at AT TIME ZONE 'UTC' AS cancelled_at,
       s.trial_ends_at AT TIME ZONE 'UTC' AS trial_ends_at
FROM subscriptions s LEFT JOIN latest l ON l.subscription_id = s.id

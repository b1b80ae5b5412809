-- The subscription each lifecycle event describes, matched on customer and exact instant.
WITH e AS (
    SELECT DISTINCT id, customer_id, event_type, old_plan_id, new_plan_id, occurred_at FROM lifecycle_events
),
c AS (
    SELECT DISTINCT subscription_id, old_plan_id, new_plan_id, changed_at FROM plan_changes
),
m AS (
    SELECT e.id AS event_id, e.event_type, s.id AS sub_id
    FROM e
    LEFT JOIN subscriptions s
      ON s.customer_id = e.customer_id
     AND (
           (e.event_type IN ('signup', 'reactivate', 'trial_start') AND s.started_at = e.occurred_at)
        OR (e.event_type = 'trial_end' AND s.trial_ends_at = e.occurred_at)
        OR (e.event_type = 'churn' AND s.cancelled_at = e.occurred_at)
        OR (e.event_type IN ('upgrade', 'downgrade') AND EXISTS (
                SELECT 1 FROM c WHERE c.subscription_id = s.id AND c.changed_at = e.occurred_at
                  AND c.old_plan_id = e.old_plan_id AND c.new_plan_id = e.new_plan_id))
     )
)
SELECT event_id, event_type, min(sub_id) AS subscription_id, CAST(count(DISTINCT sub_id) AS BIGINT) AS candidates
FROM m
GROUP BY event_id, event_type

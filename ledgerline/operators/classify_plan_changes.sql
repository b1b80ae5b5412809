-- Direction and eligibility of every plan change (each id once).
WITH c AS (
    SELECT DISTINCT id, subscription_id, old_plan_id, new_plan_id, changed_at FROM plan_changes
),
tiers AS (
    SELECT id, price_monthly, dense_rank() OVER (ORDER BY price_monthly) AS tier FROM plans
)
SELECT
    c.id AS change_id,
    c.subscription_id,
    CASE WHEN o.id IS NULL OR n.id IS NULL THEN NULL
         WHEN n.price_monthly > o.price_monthly THEN 'upgrade'
         WHEN n.price_monthly < o.price_monthly THEN 'downgrade'
         ELSE 'none' END AS direction,
    coalesce(
        s.id IS NOT NULL
        AND s.cancelled_at IS NULL
        AND s.started_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 60 DAY
        AND abs(n.tier - o.tier) = 1
        AND c.changed_at >= s.started_at + INTERVAL 30 DAY
        AND c.changed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY,
        false) AS eligible
FROM c
LEFT JOIN tiers o ON o.id = c.old_plan_id
LEFT JOIN tiers n ON n.id = c.new_plan_id
LEFT JOIN subscriptions s ON s.id = c.subscription_id

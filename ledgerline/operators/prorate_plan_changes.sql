-- Proration of each plan change for the rest of a 30-day month; the invoice charges
-- the absolute amount.
WITH c AS (
    SELECT DISTINCT id, subscription_id, old_plan_id, new_plan_id, changed_at FROM plan_changes
),
p AS (
    SELECT c.id, c.subscription_id, c.changed_at,
           30 - (dayofmonth(c.changed_at AT TIME ZONE 'UTC') % 30) AS days,
           CAST((n.price_monthly - o.price_monthly) * 100 AS HUGEINT) AS delta_c
    FROM c
    LEFT JOIN plans o ON o.id = c.old_plan_id
    LEFT JOIN plans n ON n.id = c.new_plan_id
),
q AS (
    SELECT *, sign(delta_c * days) * ((2 * abs(delta_c * days) + 30) // 60) AS pr_c FROM p
)
SELECT
    id AS change_id,
    subscription_id,
    CAST(days AS INTEGER) AS days_remaining,
    CAST(CAST(pr_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(12, 2)) AS proration,
    coalesce(pr_c <> 0, false) AS has_invoice,
    CASE WHEN pr_c <> 0 THEN CAST(CAST(abs(pr_c) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(12, 2)) END AS invoice_amount,
    CASE WHEN pr_c <> 0 THEN CAST(changed_at AT TIME ZONE 'UTC' AS DATE) END AS period_start,
    CASE WHEN pr_c <> 0 THEN CAST(changed_at AT TIME ZONE 'UTC' AS DATE) + CAST(days AS INTEGER) END AS period_end,
    CASE WHEN pr_c <> 0 THEN (changed_at AT TIME ZONE 'UTC') + INTERVAL 2 DAY END AS paid_at
FROM q

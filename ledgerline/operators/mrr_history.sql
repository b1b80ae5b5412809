-- MRR at each month boundary from 2021-02-01 to 2026-01-01, with the plan in force then.
WITH ends AS (
    SELECT unnest(generate_series(TIMESTAMP '2021-02-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)) AS e
),
subs AS (
    SELECT id, customer_id, plan_id, billing_cycle,
           started_at AT TIME ZONE 'UTC' AS s, cancelled_at AT TIME ZONE 'UTC' AS c
    FROM subscriptions WHERE status IS NULL OR status <> 'trialing'
),
ch AS (
    SELECT DISTINCT id, subscription_id, old_plan_id, new_plan_id, changed_at AT TIME ZONE 'UTC' AS changed FROM plan_changes
),
live AS (
    SELECT e.e, x.* FROM ends e JOIN subs x ON x.s <= e.e AND (x.c IS NULL OR x.c > e.e)
),
planned AS (
    SELECT l.e, l.customer_id, l.billing_cycle,
           coalesce(
               (SELECT arg_max(new_plan_id, (changed, id)) FROM ch WHERE ch.subscription_id = l.id AND ch.changed <= l.e),
               (SELECT arg_min(old_plan_id, (changed, id)) FROM ch WHERE ch.subscription_id = l.id),
               l.plan_id) AS plan_id
    FROM live l
),
valued AS (
    SELECT q.e, q.customer_id,
           CAST(CASE WHEN q.billing_cycle = 'annual' THEN p.price_annual ELSE p.price_monthly * 12 END * 100 AS HUGEINT) AS a
    FROM planned q JOIN plans p ON p.id = q.plan_id
),
g AS (
    SELECT e, sum(a) AS a, count(*) AS n, count(DISTINCT customer_id) AS k FROM valued GROUP BY e
)
SELECT ends.e AS month_end,
       CAST(CAST(coalesce((2 * g.a + 12) // 24, 0) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS mrr,
       CAST(coalesce(g.n, 0) AS BIGINT) AS live_subscriptions,
       CAST(coalesce(g.k, 0) AS BIGINT) AS live_customers
FROM ends LEFT JOIN g ON g.e = ends.e
ORDER BY month_end

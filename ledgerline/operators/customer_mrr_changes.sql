-- Customers whose recurring revenue differs between two month ends, from a full grid of customers and month ends.
WITH ends AS (
    SELECT unnest(generate_series(TIMESTAMP '2021-02-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)) AS e
),
ch AS (
    SELECT DISTINCT id, subscription_id, old_plan_id, new_plan_id, changed_at AT TIME ZONE 'UTC' AS changed FROM plan_changes
),
planned AS (
    SELECT ends.e, s.customer_id, s.billing_cycle,
           coalesce(
               (SELECT arg_max(new_plan_id, (changed, id)) FROM ch WHERE ch.subscription_id = s.id AND ch.changed <= ends.e),
               (SELECT arg_min(old_plan_id, (changed, id)) FROM ch WHERE ch.subscription_id = s.id),
               s.plan_id) AS plan_id
    FROM ends JOIN subscriptions s ON s.started_at AT TIME ZONE 'UTC' <= ends.e
      AND (s.cancelled_at IS NULL OR s.cancelled_at AT TIME ZONE 'UTC' > ends.e)
    WHERE s.status IS DISTINCT FROM 'trialing'
),
mrr AS (
    SELECT q.e, q.customer_id,
           (2 * sum(CAST(CASE WHEN q.billing_cycle = 'annual' THEN p.price_annual ELSE p.price_monthly * 12 END * 100 AS HUGEINT)) + 12) // 24 AS c
    FROM planned q JOIN plans p ON p.id = q.plan_id GROUP BY ALL
),
grid AS (
    SELECT k.customer_id, ends.e, coalesce(m.c, 0) AS c
    FROM (SELECT DISTINCT customer_id FROM mrr) k CROSS JOIN ends LEFT JOIN mrr m ON m.customer_id = k.customer_id AND m.e = ends.e
),
steps AS (
    SELECT customer_id, e, c, coalesce(lag(c) OVER w, 0) AS o,
           coalesce(max(c) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ever
    FROM grid WINDOW w AS (PARTITION BY customer_id ORDER BY e)
)
SELECT customer_id, e AS month_end,
       CASE WHEN o = 0 AND ever = 0 THEN 'new' WHEN o = 0 THEN 'reactivation' WHEN c = 0 THEN 'churn'
            WHEN c > o THEN 'expansion' ELSE 'contraction' END AS kind,
       CAST(CAST(o AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS opening_mrr,
       CAST(CAST(c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS closing_mrr,
       CAST(CAST(c - o AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS change
FROM steps WHERE c <> o

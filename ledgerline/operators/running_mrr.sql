-- Running MRR from the rounded monthly bridge components, floored at zero per row.
WITH m AS (
    SELECT * FROM (
        WITH s AS (
            SELECT x.customer_id,
                   CAST(date_trunc('month', x.started_at AT TIME ZONE 'UTC') AS DATE) AS sm,
                   CAST(date_trunc('month', x.cancelled_at AT TIME ZONE 'UTC') AS DATE) AS cm,
                   CAST(CASE WHEN x.billing_cycle = 'annual' THEN p.price_annual ELSE p.price_monthly * 12 END * 100
                        AS HUGEINT) AS a
            FROM subscriptions x JOIN plans p ON p.id = x.plan_id
        ),
        new_part AS (
            SELECT sm AS month, sum(a) AS new_a FROM s
            WHERE sm = (SELECT min(s2.sm) FROM s s2 WHERE s2.customer_id = s.customer_id) GROUP BY sm
        ),
        churn_part AS (SELECT cm AS month, sum(a) AS churn_a FROM s WHERE cm IS NOT NULL GROUP BY cm),
        ev AS (
            SELECT DISTINCT id, event_type, old_plan_id, new_plan_id, occurred_at FROM lifecycle_events
            WHERE event_type IN ('upgrade', 'downgrade')
        ),
        change_part AS (
            SELECT CAST(date_trunc('month', e.occurred_at AT TIME ZONE 'UTC') AS DATE) AS month,
                   sum(CASE WHEN e.event_type = 'upgrade' THEN CAST((n.price_monthly - o.price_monthly) * 100 AS HUGEINT) END) AS exp_c,
                   sum(CASE WHEN e.event_type = 'downgrade' THEN CAST((o.price_monthly - n.price_monthly) * 100 AS HUGEINT) END) AS con_c
            FROM ev e LEFT JOIN plans o ON o.id = e.old_plan_id LEFT JOIN plans n ON n.id = e.new_plan_id
            GROUP BY 1
        ),
        months AS (SELECT month FROM new_part UNION SELECT month FROM churn_part UNION SELECT month FROM change_part)
        SELECT mo.month,
               (2 * coalesce(np.new_a, 0) + 12) // 24 + coalesce(ch.exp_c, 0) - coalesce(ch.con_c, 0)
                   - (2 * coalesce(cp.churn_a, 0) + 12) // 24 AS step_c
        FROM months mo
        LEFT JOIN new_part np ON np.month = mo.month
        LEFT JOIN churn_part cp ON cp.month = mo.month
        LEFT JOIN change_part ch ON ch.month = mo.month
    )
)
SELECT month,
       CAST(CAST(greatest(sum(step_c) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
            AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(22, 2)) AS running_mrr
FROM m
ORDER BY month

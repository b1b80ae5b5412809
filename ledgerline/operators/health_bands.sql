-- good / warn / bad band per month for churn rate, NRR and net new MRR.
WITH churn AS (
WITH starts AS (
    SELECT CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS new_subs
    FROM subscriptions GROUP BY 1
),
cancels AS (
    SELECT CAST(date_trunc('month', cancelled_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS churned
    FROM subscriptions WHERE cancelled_at IS NOT NULL GROUP BY 1
)
SELECT
    s.month,
    CAST(s.new_subs AS BIGINT) AS new_subs,
    CAST(coalesce(c.churned, 0) AS BIGINT) AS churned,
    CAST(CAST((2 * coalesce(c.churned, 0) * 10000 + s.new_subs) // (2 * s.new_subs) AS DECIMAL(18, 0)) * 0.01
        AS DECIMAL(10, 2)) AS churn_rate_pct
FROM starts s
LEFT JOIN cancels c ON c.month = s.month
),
nrr AS (
WITH priced AS (
    SELECT CAST(date_trunc('month', s.started_at AT TIME ZONE 'UTC') AS DATE) AS month,
           s.status,
           CAST(CASE WHEN s.billing_cycle = 'annual' THEN p.price_annual ELSE p.price_monthly * 12 END * 100 AS HUGEINT)
               AS annual_cents
    FROM subscriptions s
    JOIN plans p ON p.id = s.plan_id
),
m AS (
    SELECT month,
           sum(annual_cents) AS start_c,
           coalesce(sum(annual_cents) FILTER (WHERE status = 'active'), 0) AS kept_c
    FROM priced GROUP BY month
)
SELECT
    month,
    CAST(CAST((2 * start_c + 12) // 24 AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS starting_mrr,
    CAST(CAST((2 * kept_c + 12) // 24 AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS retained_mrr,
    CASE WHEN start_c > 0
         THEN CAST(CAST((2 * kept_c * 1000 + start_c) // (2 * start_c) AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(10, 1))
    END AS nrr_pct
FROM m
),
movement AS (
WITH s AS (
    SELECT x.customer_id,
           CAST(date_trunc('month', x.started_at AT TIME ZONE 'UTC') AS DATE) AS sm,
           CAST(date_trunc('month', x.cancelled_at AT TIME ZONE 'UTC') AS DATE) AS cm,
           CAST(CASE WHEN x.billing_cycle = 'annual' THEN p.price_annual ELSE p.price_monthly * 12 END * 100 AS HUGEINT) AS a
    FROM subscriptions x JOIN plans p ON p.id = x.plan_id
),
new_part AS (
    SELECT sm AS month, sum(a) AS new_a FROM s
    WHERE sm = (SELECT min(s2.sm) FROM s s2 WHERE s2.customer_id = s.customer_id)
    GROUP BY sm
),
churn_part AS (
    SELECT cm AS month, sum(a) AS churn_a FROM s WHERE cm IS NOT NULL GROUP BY cm
),
ev AS (
    SELECT DISTINCT id, event_type, old_plan_id, new_plan_id, occurred_at FROM lifecycle_events
    WHERE event_type IN ('upgrade', 'downgrade')
),
change_part AS (
    SELECT CAST(date_trunc('month', e.occurred_at AT TIME ZONE 'UTC') AS DATE) AS month,
           sum(CASE WHEN e.event_type = 'upgrade' THEN CAST((n.price_monthly - o.price_monthly) * 100 AS HUGEINT) END) AS exp_c,
           sum(CASE WHEN e.event_type = 'downgrade' THEN CAST((o.price_monthly - n.price_monthly) * 100 AS HUGEINT) END) AS con_c
    FROM ev e
    LEFT JOIN plans o ON o.id = e.old_plan_id
    LEFT JOIN plans n ON n.id = e.new_plan_id
    GROUP BY 1
),
months AS (
    SELECT month FROM new_part UNION SELECT month FROM churn_part UNION SELECT month FROM change_part
),
parts AS (
    SELECT m.month,
           coalesce(np.new_a, 0) AS new_a, coalesce(cp.churn_a, 0) AS churn_a,
           coalesce(ch.exp_c, 0) AS exp_c, coalesce(ch.con_c, 0) AS con_c
    FROM months m
    LEFT JOIN new_part np ON np.month = m.month
    LEFT JOIN churn_part cp ON cp.month = m.month
    LEFT JOIN change_part ch ON ch.month = m.month
),
netted AS (
    SELECT *, new_a - churn_a + 12 * (exp_c - con_c) AS net12 FROM parts
)
SELECT
    month,
    CAST(CAST((2 * new_a + 12) // 24 AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS new_mrr,
    CAST(CAST(exp_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS expansion_mrr,
    CAST(CAST(con_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS contraction_mrr,
    CAST(CAST((2 * churn_a + 12) // 24 AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS churned_mrr,
    CAST(CAST(sign(net12) * ((2 * abs(net12) + 12) // 24) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS net_new_mrr
FROM netted
)
SELECT 'churn' AS metric, month, CAST(churn_rate_pct AS DECIMAL(22, 2)) AS value,
       CASE WHEN coalesce(churn_rate_pct, 0) > 5 THEN 'bad' WHEN coalesce(churn_rate_pct, 0) > 2 THEN 'warn' ELSE 'good' END AS band
FROM churn
UNION ALL
SELECT 'nrr', month, CAST(nrr_pct AS DECIMAL(22, 2)),
       CASE WHEN coalesce(nrr_pct, 0) >= 100 THEN 'good' WHEN coalesce(nrr_pct, 0) >= 80 THEN 'warn' ELSE 'bad' END
FROM nrr
UNION ALL
SELECT 'net_mrr', month, CAST(net_new_mrr AS DECIMAL(22, 2)),
       CASE WHEN coalesce(net_new_mrr, 0) >= 0 THEN 'good' ELSE 'bad' END
FROM movement

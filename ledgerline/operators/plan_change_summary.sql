-- Monthly upgrades, downgrades, signed proration total and MRR delta.
WITH c AS (
    SELECT DISTINCT id, old_plan_id, new_plan_id, changed_at FROM plan_changes
),
p AS (
    SELECT CAST(date_trunc('month', c.changed_at AT TIME ZONE 'UTC') AS DATE) AS month,
           CAST((n.price_monthly - o.price_monthly) * 100 AS HUGEINT) AS delta_c,
           30 - (dayofmonth(c.changed_at AT TIME ZONE 'UTC') % 30) AS days
    FROM c JOIN plans o ON o.id = c.old_plan_id JOIN plans n ON n.id = c.new_plan_id
)
SELECT
    month,
    CAST(count(*) FILTER (WHERE delta_c > 0) AS BIGINT) AS upgrades,
    CAST(count(*) FILTER (WHERE delta_c < 0) AS BIGINT) AS downgrades,
    CAST(CAST(sum(sign(delta_c * days) * ((2 * abs(delta_c * days) + 30) // 60)) AS DECIMAL(18, 0)) * 0.01
         AS DECIMAL(20, 2)) AS proration_total,
    CAST(CAST(sum(delta_c) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS mrr_delta
FROM p
GROUP BY month
ORDER BY month

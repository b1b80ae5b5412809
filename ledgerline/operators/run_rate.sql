-- Current MRR and ARR with dashboard defaults, and MRR / 30 as the daily run rate.
WITH total AS (
    SELECT CAST(sum(CASE WHEN s.billing_cycle = 'annual' THEN p.price_annual ELSE p.price_monthly * 12 END) * 100
                AS HUGEINT) AS annual_cents
    FROM subscriptions s JOIN plans p ON p.id = s.plan_id
    WHERE s.status = 'active'
),
m AS (
    SELECT coalesce((2 * annual_cents + 12) // 24, 0) AS mrr_c, annual_cents FROM total
)
SELECT
    CAST(CAST(mrr_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS mrr,
    CAST(CAST(coalesce(annual_cents, mrr_c * 12) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS arr,
    CAST(CAST((2 * mrr_c + 30) // 60 AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS daily_run_rate
FROM m

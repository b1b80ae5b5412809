-- Fixed 30- or 365-day billing periods while a period starts before cancellation or now.
WITH s AS (
    SELECT x.id, x.customer_id, x.started_at,
           CASE WHEN x.billing_cycle = 'annual' THEN 365 ELSE 30 END AS len,
           CASE WHEN x.billing_cycle = 'annual' THEN p.price_annual ELSE p.price_monthly END AS amount,
           epoch_us(least(coalesce(x.cancelled_at, TIMESTAMPTZ '2026-01-01 00:00:00+00'),
                          TIMESTAMPTZ '2026-01-01 00:00:00+00')) - epoch_us(x.started_at) AS span
    FROM subscriptions x JOIN plans p ON p.id = x.plan_id
),
n AS (
    SELECT *, CASE WHEN span > 0 THEN (span + len * 86400000000 - 1) // (len * 86400000000) ELSE 0 END AS periods
    FROM s
)
SELECT
    id AS subscription_id,
    customer_id,
    CAST(k AS INTEGER) AS period_index,
    CAST(amount AS DECIMAL(10, 2)) AS amount,
    'ZAR' AS currency,
    CAST((started_at AT TIME ZONE 'UTC') + to_days(CAST(k * len AS INTEGER)) AS DATE) AS period_start,
    CAST((started_at AT TIME ZONE 'UTC') + to_days(CAST((k + 1) * len AS INTEGER)) AS DATE) AS period_end
FROM n, range(0, periods) AS r(k)

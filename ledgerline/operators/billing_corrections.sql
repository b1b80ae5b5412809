-- Billing periods whose invoices don't add up to the price that was due, period by period.
WITH subs AS (
    SELECT id, customer_id, plan_id, billing_cycle, CASE WHEN billing_cycle = 'annual' THEN 365 ELSE 30 END AS days,
           coalesce(trial_ends_at, started_at) AT TIME ZONE 'UTC' AS s,
           least(coalesce(cancelled_at AT TIME ZONE 'UTC', TIMESTAMP '2026-01-01'), TIMESTAMP '2026-01-01') AS e,
           coalesce(trim(lower(status)) IN ('cancelled', 'canceled') AND cancelled_at IS NULL, false) AS unclear
    FROM subscriptions
),
ch AS (
    SELECT DISTINCT id, subscription_id, old_plan_id, new_plan_id, changed_at AT TIME ZONE 'UTC' AS c FROM plan_changes
),
periods AS (
    SELECT subs.*, s + to_days(CAST(days * n AS INTEGER)) AS at0
    FROM subs JOIN range(0, 2000) r(n) ON s + to_days(CAST(days * n AS INTEGER)) < e
),
due AS (
    SELECT q.id, CAST(at0 AS DATE) AS ps, CAST(at0 + to_days(days) AS DATE) AS pe,
           CASE WHEN billing_cycle = 'annual' THEN p.price_annual ELSE p.price_monthly END AS price
    FROM (
        SELECT *, coalesce(
            (SELECT arg_max(new_plan_id, (c, ch.id)) FROM ch WHERE ch.subscription_id = periods.id AND c <= at0),
            (SELECT arg_min(old_plan_id, c) FROM ch WHERE ch.subscription_id = periods.id), plan_id) AS plan_then
        FROM periods
    ) q LEFT JOIN plans p ON p.id = q.plan_then
),
billed AS (
    SELECT subscription_id AS id, period_start AS ps, period_end AS pe, sum(coalesce(amount, 0)) AS amount FROM invoices GROUP BY ALL
),
both_sides AS (
    SELECT coalesce(d.id, b.id) AS id, coalesce(d.ps, b.ps) AS ps, coalesce(d.pe, b.pe) AS pe, d.id IS NOT NULL AS is_due,
           coalesce(d.price, 0) AS expected, coalesce(b.amount, 0) AS billed
    FROM due d FULL JOIN billed b ON b.id = d.id AND b.ps = d.ps AND b.pe = d.pe
)
SELECT x.id AS subscription_id, s.customer_id, ps AS period_start, pe AS period_end,
       CAST(expected AS DECIMAL(20, 2)) AS expected, CAST(billed AS DECIMAL(20, 2)) AS billed,
       CAST(expected - billed AS DECIMAL(20, 2)) AS correction
FROM both_sides x JOIN subs s ON s.id = x.id
WHERE expected <> billed AND NOT s.unclear
  AND x.id NOT IN (SELECT id FROM due WHERE price IS NULL)
  AND (is_due OR NOT EXISTS (SELECT 1 FROM ch WHERE ch.subscription_id = x.id AND CAST(ch.c AS DATE) = x.ps))
  AND NOT EXISTS (
      SELECT 1 FROM invoices i WHERE i.customer_id = s.customer_id AND i.period_start = ps AND i.period_end = pe
        AND NOT EXISTS (SELECT 1 FROM subs k WHERE k.id = i.subscription_id))

-- Every subscription with a known plan at its current list price, per year and per month.
SELECT
    s.id AS subscription_id,
    s.customer_id,
    p.name AS plan,
    s.billing_cycle,
    CAST(CASE WHEN s.billing_cycle = 'annual' THEN p.price_annual ELSE p.price_monthly * 12 END AS DECIMAL(12, 2))
        AS annual_value,
    CAST(CAST((2 * CAST(CASE WHEN s.billing_cycle = 'annual' THEN p.price_annual ELSE p.price_monthly * 12 END * 100
        AS HUGEINT) + 12) // 24 AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(12, 2)) AS monthly_value
FROM subscriptions s
JOIN plans p ON p.id = s.plan_id

-- Current MRR, ARR and active subscriptions per stored customer country.
WITH active AS (
    SELECT c.country, s.customer_id,
           CAST(CASE WHEN s.billing_cycle = 'annual' THEN p.price_annual ELSE p.price_monthly * 12 END * 100 AS HUGEINT)
               AS annual_cents
    FROM subscriptions s
    JOIN plans p ON p.id = s.plan_id
    JOIN customers c ON c.id = s.customer_id
    WHERE s.status = 'active'
),
g AS (
    SELECT country, count(*) AS subscriptions, count(DISTINCT customer_id) AS customers, sum(annual_cents) AS c
    FROM active GROUP BY country
)
SELECT
    country,
    CAST(subscriptions AS BIGINT) AS subscriptions,
    CAST(customers AS BIGINT) AS customers,
    CAST(CAST((2 * c + 12) // 24 AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS mrr,
    CAST(CAST(c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS arr
FROM g
ORDER BY mrr DESC, country NULLS FIRST

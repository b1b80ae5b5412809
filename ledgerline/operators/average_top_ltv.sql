-- Integer mean (halves up) of lifetime revenue over the top-20 LTV rows; 0 when none.
WITH top AS (
WITH revenue AS (
    SELECT customer_id, sum(amount) AS revenue, count(*) AS payments
    FROM (SELECT DISTINCT id, customer_id, amount FROM payments WHERE status = 'succeeded')
    GROUP BY customer_id
),
grain AS (
    SELECT s.customer_id, c.name, c.country, p.name AS plan, s.status, s.started_at, s.cancelled_at, count(*) AS n
    FROM subscriptions s
    JOIN plans p ON p.id = s.plan_id
    JOIN customers c ON c.id = s.customer_id
    GROUP BY ALL
),
measured AS (
    SELECT g.*,
           coalesce(r.revenue, 0) * g.n AS lifetime_revenue,
           coalesce(r.payments, 0) * g.n AS total_payments,
           (epoch_us(coalesce(g.cancelled_at, TIMESTAMPTZ '2026-01-01 00:00:00+00')) - epoch_us(g.started_at))
               // 86400000000 AS days
    FROM grain g LEFT JOIN revenue r ON r.customer_id = g.customer_id
)
SELECT
    customer_id, name, country, plan, status,
    started_at AT TIME ZONE 'UTC' AS started_at,
    cancelled_at AT TIME ZONE 'UTC' AS cancelled_at,
    CAST(lifetime_revenue AS DECIMAL(20, 2)) AS lifetime_revenue,
    CAST(total_payments AS BIGINT) AS total_payments,
    CAST(CAST(sign(days) * ((20 * abs(days) + 30) // 60) AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(10, 1)) AS months_as_customer
FROM measured
ORDER BY lifetime_revenue DESC, customer_id, started_at, plan, status, cancelled_at NULLS FIRST
LIMIT 20
),
s AS (SELECT CAST(sum(lifetime_revenue) * 100 AS HUGEINT) AS c, count(*) AS n FROM top)
SELECT CAST(CASE WHEN n = 0 THEN 0 ELSE floor((CAST(c AS DOUBLE) / n + 50) / 100) END AS BIGINT) AS avg_ltv FROM s

-- Customers whose past cancellations and churn events (each id once) differ in number.
WITH c AS (
    SELECT customer_id, count(*) AS n FROM subscriptions
    WHERE cancelled_at IS NOT NULL AND cancelled_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
    GROUP BY customer_id
),
e AS (
    SELECT customer_id, count(DISTINCT id) AS n FROM lifecycle_events
    WHERE event_type = 'churn' AND occurred_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT coalesce(c.customer_id, e.customer_id) AS customer_id,
       CAST(coalesce(c.n, 0) AS BIGINT) AS cancellations,
       CAST(coalesce(e.n, 0) AS BIGINT) AS churn_events
FROM c FULL OUTER JOIN e ON e.customer_id = c.customer_id
WHERE coalesce(c.n, 0) <> coalesce(e.n, 0)

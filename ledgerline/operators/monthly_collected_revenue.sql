-- Cash per UTC month of processing (each payment id once).
WITH p AS (
    SELECT DISTINCT id, customer_id, amount, status,
           CAST(date_trunc('month', processed_at AT TIME ZONE 'UTC') AS DATE) AS month
    FROM payments
)
SELECT
    month,
    CAST(coalesce(sum(amount) FILTER (WHERE status = 'succeeded'), 0) AS DECIMAL(20, 2)) AS collected,
    CAST(coalesce(sum(amount) FILTER (WHERE status = 'refunded'), 0) AS DECIMAL(20, 2)) AS refunded,
    CAST(coalesce(sum(amount) FILTER (WHERE status = 'succeeded'), 0)
         - coalesce(sum(amount) FILTER (WHERE status = 'refunded'), 0) AS DECIMAL(20, 2)) AS net_collected,
    CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_attempts,
    CAST(count(DISTINCT customer_id) FILTER (WHERE status = 'succeeded') AS BIGINT) AS paying_customers
FROM p
GROUP BY month
ORDER BY month

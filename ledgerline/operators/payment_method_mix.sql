-- Attempts, outcomes and collected amount per UTC month of processing and payment
-- method (each payment id once; trimmed, lower-case, credit_card as card, else unknown).
WITH p AS (
    SELECT DISTINCT id, payment_method, amount, status, processed_at FROM payments
),
m AS (
    SELECT
        CAST(date_trunc('month', processed_at AT TIME ZONE 'UTC') AS DATE) AS month,
        CASE
            WHEN payment_method IS NULL OR trim(payment_method) = '' THEN 'unknown'
            WHEN lower(trim(payment_method)) = 'credit_card' THEN 'card'
            ELSE lower(trim(payment_method))
        END AS payment_method,
        amount, status
    FROM p
)
SELECT
    month,
    payment_method,
    CAST(count(*) AS BIGINT) AS attempts,
    CAST(count(*) FILTER (WHERE status = 'succeeded') AS BIGINT) AS succeeded,
    CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed,
    CAST(count(*) FILTER (WHERE status = 'refunded') AS BIGINT) AS refunded,
    CAST(coalesce(sum(amount) FILTER (WHERE status = 'succeeded'), 0) AS DECIMAL(20, 2)) AS collected,
    CAST(round(CAST(count(*) FILTER (WHERE status = 'failed') AS DECIMAL(30, 10)) * 100 / count(*), 2) AS DECIMAL(7, 2))
        AS failure_rate_pct
FROM m
GROUP BY ALL
ORDER BY month, payment_method

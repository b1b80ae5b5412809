-- Each subscribing customer with their first start and its UTC month.
SELECT
    customer_id,
    CAST(date_trunc('month', min(started_at) AT TIME ZONE 'UTC') AS DATE) AS cohort_month,
    min(started_at) AT TIME ZONE 'UTC' AS first_started_at
FROM subscriptions
GROUP BY customer_id

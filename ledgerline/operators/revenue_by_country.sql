-- Collected (succeeded) revenue per stored customer country.
WITH pay AS (
    SELECT DISTINCT id, customer_id, amount FROM payments WHERE status = 'succeeded'
),
per AS (
    SELECT c.country, p.customer_id, CAST(p.amount * 100 AS HUGEINT) AS cents
    FROM pay p JOIN customers c ON c.id = p.customer_id
),
g AS (
    SELECT country, count(DISTINCT customer_id) AS customers, count(*) AS total_payments, sum(cents) AS cents
    FROM per GROUP BY country
)
SELECT
    country,
    CAST(customers AS BIGINT) AS customers,
    CAST(total_payments AS BIGINT) AS total_payments,
    CAST(CAST(cents AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS total_revenue,
    CAST(CAST((2 * cents + total_payments) // (2 * total_payments) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2))
        AS avg_payment,
    CAST(CAST((2 * cents + customers) // (2 * customers) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2))
        AS revenue_per_customer
FROM g
ORDER BY total_revenue DESC, country NULLS FIRST

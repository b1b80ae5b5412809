-- Monthly statements: every customer and month from the first entry on, summed anew from all its invoices.
WITH inv AS (
    SELECT customer_id, CAST(amount * 100 AS HUGEINT) AS a,
           CAST(period_start AS TIMESTAMP) AS b, paid_at AT TIME ZONE 'UTC' AS p
    FROM invoices WHERE amount IS NOT NULL AND status IS DISTINCT FROM 'void'
),
entries AS (
    SELECT customer_id, b AS t, a AS billed, 0 AS settled FROM inv WHERE b < TIMESTAMP '2026-01-01'
    UNION ALL SELECT customer_id, p, 0, a FROM inv WHERE p < TIMESTAMP '2026-01-01'
),
spans AS (SELECT customer_id, date_trunc('month', min(t)) AS m0 FROM entries GROUP BY customer_id),
months AS (
    SELECT customer_id, unnest(generate_series(CAST(m0 AS TIMESTAMP), TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS m FROM spans
),
sums AS (
    SELECT m.customer_id, m.m,
           coalesce(sum(e.billed - e.settled) FILTER (e.t < m.m), 0) AS o,
           coalesce(sum(e.billed) FILTER (e.t >= m.m), 0) AS b,
           coalesce(sum(e.settled) FILTER (e.t >= m.m), 0) AS s
    FROM months m JOIN entries e ON e.customer_id = m.customer_id AND e.t < m.m + INTERVAL 1 MONTH
    GROUP BY ALL
),
unsettled AS (
    SELECT m.customer_id, m.m, count(*) AS n FROM months m JOIN inv i
      ON i.customer_id = m.customer_id AND i.b < m.m + INTERVAL 1 MONTH AND (i.p IS NULL OR i.p >= m.m + INTERVAL 1 MONTH)
    GROUP BY ALL
)
SELECT s.customer_id, CAST(s.m AS DATE) AS month,
       CAST(CAST(o AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS opening,
       CAST(CAST(b AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS billed,
       CAST(CAST(s.s AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS settled,
       CAST(CAST(o + b - s.s AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS closing,
       CAST(coalesce(n, 0) AS BIGINT) AS open_invoices
FROM sums s LEFT JOIN unsettled u ON u.customer_id = s.customer_id AND u.m = s.m

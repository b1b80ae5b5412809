-- Share of each first-start cohort subscribed 1, 3, 6 and 12 calendar months after
-- each customer's own first start (any subscription covering that instant).
WITH subs AS (
    SELECT customer_id, started_at AT TIME ZONE 'UTC' AS s, cancelled_at AT TIME ZONE 'UTC' AS c FROM subscriptions
),
firsts AS (
    SELECT customer_id, min(s) AS f FROM subs GROUP BY customer_id
),
flags AS (
    SELECT f.customer_id, CAST(date_trunc('month', f.f) AS DATE) AS cohort,
           bool_or(x.s <= f.f + INTERVAL 1 MONTH AND (x.c IS NULL OR x.c > f.f + INTERVAL 1 MONTH)) AS r1,
           bool_or(x.s <= f.f + INTERVAL 3 MONTH AND (x.c IS NULL OR x.c > f.f + INTERVAL 3 MONTH)) AS r3,
           bool_or(x.s <= f.f + INTERVAL 6 MONTH AND (x.c IS NULL OR x.c > f.f + INTERVAL 6 MONTH)) AS r6,
           bool_or(x.s <= f.f + INTERVAL 12 MONTH AND (x.c IS NULL OR x.c > f.f + INTERVAL 12 MONTH)) AS r12
    FROM firsts f JOIN subs x ON x.customer_id = f.customer_id
    GROUP BY f.customer_id, f.f
),
g AS (
    SELECT cohort, count(*) AS n,
           count(*) FILTER (WHERE r1) AS k1, count(*) FILTER (WHERE r3) AS k3,
           count(*) FILTER (WHERE r6) AS k6, count(*) FILTER (WHERE r12) AS k12
    FROM flags GROUP BY cohort
)
SELECT
    cohort,
    CAST(n AS BIGINT) AS cohort_size,
    CAST(CAST((2 * k1 * 1000 + n) // (2 * n) AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(5, 1)) AS pct_m1,
    CAST(CAST((2 * k3 * 1000 + n) // (2 * n) AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(5, 1)) AS pct_m3,
    CAST(CAST((2 * k6 * 1000 + n) // (2 * n) AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(5, 1)) AS pct_m6,
    CAST(CAST((2 * k12 * 1000 + n) // (2 * n) AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(5, 1)) AS pct_m12
FROM g
ORDER BY cohort

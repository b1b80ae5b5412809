-- Colour band of every retention grid cell: high >= 80, good >= 60, fair >= 40, low.
WITH grid AS (
WITH subs AS (
    SELECT customer_id, started_at AT TIME ZONE 'UTC' AS s, cancelled_at AT TIME ZONE 'UTC' AS c FROM subscriptions
),
firsts AS (SELECT customer_id, min(s) AS f FROM subs GROUP BY customer_id),
flags AS (
    SELECT f.customer_id, f.f, CAST(date_trunc('month', f.f) AS DATE) AS cohort,
           bool_or(x.s <= f.f + INTERVAL 1 MONTH AND (x.c IS NULL OR x.c > f.f + INTERVAL 1 MONTH)) AS r1,
           bool_or(x.s <= f.f + INTERVAL 2 MONTH AND (x.c IS NULL OR x.c > f.f + INTERVAL 2 MONTH)) AS r2,
           bool_or(x.s <= f.f + INTERVAL 3 MONTH AND (x.c IS NULL OR x.c > f.f + INTERVAL 3 MONTH)) AS r3,
           bool_or(x.s <= f.f + INTERVAL 4 MONTH AND (x.c IS NULL OR x.c > f.f + INTERVAL 4 MONTH)) AS r4,
           bool_or(x.s <= f.f + INTERVAL 5 MONTH AND (x.c IS NULL OR x.c > f.f + INTERVAL 5 MONTH)) AS r5,
           bool_or(x.s <= f.f + INTERVAL 6 MONTH AND (x.c IS NULL OR x.c > f.f + INTERVAL 6 MONTH)) AS r6,
           bool_or(x.s <= f.f + INTERVAL 7 MONTH AND (x.c IS NULL OR x.c > f.f + INTERVAL 7 MONTH)) AS r7,
           bool_or(x.s <= f.f + INTERVAL 8 MONTH AND (x.c IS NULL OR x.c > f.f + INTERVAL 8 MONTH)) AS r8,
           bool_or(x.s <= f.f + INTERVAL 9 MONTH AND (x.c IS NULL OR x.c > f.f + INTERVAL 9 MONTH)) AS r9,
           bool_or(x.s <= f.f + INTERVAL 10 MONTH AND (x.c IS NULL OR x.c > f.f + INTERVAL 10 MONTH)) AS r10,
           bool_or(x.s <= f.f + INTERVAL 11 MONTH AND (x.c IS NULL OR x.c > f.f + INTERVAL 11 MONTH)) AS r11,
           bool_or(x.s <= f.f + INTERVAL 12 MONTH AND (x.c IS NULL OR x.c > f.f + INTERVAL 12 MONTH)) AS r12
    FROM firsts f JOIN subs x ON x.customer_id = f.customer_id
    GROUP BY f.customer_id, f.f
),
g AS (
    SELECT cohort, count(*) AS n, max(f) AS last_f, count(*) FILTER (WHERE r1) AS k1, count(*) FILTER (WHERE r2) AS k2, count(*) FILTER (WHERE r3) AS k3, count(*) FILTER (WHERE r4) AS k4, count(*) FILTER (WHERE r5) AS k5, count(*) FILTER (WHERE r6) AS k6, count(*) FILTER (WHERE r7) AS k7, count(*) FILTER (WHERE r8) AS k8, count(*) FILTER (WHERE r9) AS k9, count(*) FILTER (WHERE r10) AS k10, count(*) FILTER (WHERE r11) AS k11, count(*) FILTER (WHERE r12) AS k12
    FROM flags GROUP BY cohort
)
SELECT
    cohort,
    CAST(n AS BIGINT) AS cohort_size,
    CAST(100.0 AS DECIMAL(5, 1)) AS pct_m0,
    CASE WHEN last_f + INTERVAL 1 MONTH <= TIMESTAMP '2026-01-01 00:00:00' THEN CAST(CAST((2 * k1 * 1000 + n) // (2 * n) AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(5, 1)) END AS pct_m1,
    CASE WHEN last_f + INTERVAL 2 MONTH <= TIMESTAMP '2026-01-01 00:00:00' THEN CAST(CAST((2 * k2 * 1000 + n) // (2 * n) AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(5, 1)) END AS pct_m2,
    CASE WHEN last_f + INTERVAL 3 MONTH <= TIMESTAMP '2026-01-01 00:00:00' THEN CAST(CAST((2 * k3 * 1000 + n) // (2 * n) AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(5, 1)) END AS pct_m3,
    CASE WHEN last_f + INTERVAL 4 MONTH <= TIMESTAMP '2026-01-01 00:00:00' THEN CAST(CAST((2 * k4 * 1000 + n) // (2 * n) AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(5, 1)) END AS pct_m4,
    CASE WHEN last_f + INTERVAL 5 MONTH <= TIMESTAMP '2026-01-01 00:00:00' THEN CAST(CAST((2 * k5 * 1000 + n) // (2 * n) AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(5, 1)) END AS pct_m5,
    CASE WHEN last_f + INTERVAL 6 MONTH <= TIMESTAMP '2026-01-01 00:00:00' THEN CAST(CAST((2 * k6 * 1000 + n) // (2 * n) AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(5, 1)) END AS pct_m6,
    CASE WHEN last_f + INTERVAL 7 MONTH <= TIMESTAMP '2026-01-01 00:00:00' THEN CAST(CAST((2 * k7 * 1000 + n) // (2 * n) AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(5, 1)) END AS pct_m7,
    CASE WHEN last_f + INTERVAL 8 MONTH <= TIMESTAMP '2026-01-01 00:00:00' THEN CAST(CAST((2 * k8 * 1000 + n) // (2 * n) AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(5, 1)) END AS pct_m8,
    CASE WHEN last_f + INTERVAL 9 MONTH <= TIMESTAMP '2026-01-01 00:00:00' THEN CAST(CAST((2 * k9 * 1000 + n) // (2 * n) AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(5, 1)) END AS pct_m9,
    CASE WHEN last_f + INTERVAL 10 MONTH <= TIMESTAMP '2026-01-01 00:00:00' THEN CAST(CAST((2 * k10 * 1000 + n) // (2 * n) AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(5, 1)) END AS pct_m10,
    CASE WHEN last_f + INTERVAL 11 MONTH <= TIMESTAMP '2026-01-01 00:00:00' THEN CAST(CAST((2 * k11 * 1000 + n) // (2 * n) AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(5, 1)) END AS pct_m11,
    CASE WHEN last_f + INTERVAL 12 MONTH <= TIMESTAMP '2026-01-01 00:00:00' THEN CAST(CAST((2 * k12 * 1000 + n) // (2 * n) AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(5, 1)) END AS pct_m12
FROM g
),
cells AS (
SELECT cohort, 0 AS horizon, pct_m0 AS pct FROM grid
UNION ALL
SELECT cohort, 1 AS horizon, pct_m1 AS pct FROM grid
UNION ALL
SELECT cohort, 2 AS horizon, pct_m2 AS pct FROM grid
UNION ALL
SELECT cohort, 3 AS horizon, pct_m3 AS pct FROM grid
UNION ALL
SELECT cohort, 4 AS horizon, pct_m4 AS pct FROM grid
UNION ALL
SELECT cohort, 5 AS horizon, pct_m5 AS pct FROM grid
UNION ALL
SELECT cohort, 6 AS horizon, pct_m6 AS pct FROM grid
UNION ALL
SELECT cohort, 7 AS horizon, pct_m7 AS pct FROM grid
UNION ALL
SELECT cohort, 8 AS horizon, pct_m8 AS pct FROM grid
UNION ALL
SELECT cohort, 9 AS horizon, pct_m9 AS pct FROM grid
UNION ALL
SELECT cohort, 10 AS horizon, pct_m10 AS pct FROM grid
UNION ALL
SELECT cohort, 11 AS horizon, pct_m11 AS pct FROM grid
UNION ALL
SELECT cohort, 12 AS horizon, pct_m12 AS pct FROM grid
)
SELECT cohort, CAST(horizon AS INTEGER) AS horizon, pct,
       CASE WHEN pct IS NULL THEN NULL WHEN pct >= 80 THEN 'high' WHEN pct >= 60 THEN 'good'
            WHEN pct >= 40 THEN 'fair' ELSE 'low' END AS band
FROM cells

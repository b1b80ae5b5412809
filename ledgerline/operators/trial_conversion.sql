-- Trials per start month: converted, lost during the trial, still running.
WITH t AS (
    SELECT CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE) AS month,
           CASE WHEN trial_ends_at > TIMESTAMPTZ '2026-01-01 00:00:00+00'
                     AND (cancelled_at IS NULL OR cancelled_at > TIMESTAMPTZ '2026-01-01 00:00:00+00') THEN 'running'
                WHEN cancelled_at IS NOT NULL
                     AND cancelled_at <= least(trial_ends_at, TIMESTAMPTZ '2026-01-01 00:00:00+00') THEN 'lost'
                ELSE 'converted' END AS o
    FROM subscriptions WHERE trial_ends_at IS NOT NULL
),
g AS (
    SELECT month, count(*) AS trials,
           count(*) FILTER (WHERE o = 'converted') AS converted,
           count(*) FILTER (WHERE o = 'lost') AS lost,
           count(*) FILTER (WHERE o = 'running') AS running
    FROM t GROUP BY month
)
SELECT month,
       CAST(trials AS BIGINT) AS trials, CAST(converted AS BIGINT) AS converted,
       CAST(lost AS BIGINT) AS lost, CAST(running AS BIGINT) AS running,
       CASE WHEN converted + lost > 0 THEN
           CAST(CAST((2 * converted * 1000 + converted + lost) // (2 * (converted + lost)) AS DECIMAL(18, 0)) * 0.1
                AS DECIMAL(5, 1)) END AS conversion_pct
FROM g
ORDER BY month

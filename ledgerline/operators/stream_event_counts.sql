-- Events per UTC month of occurrence and stored event type, each id once.
SELECT CAST(date_trunc('month', occurred_at AT TIME ZONE 'UTC') AS DATE) AS month,
       event_type,
       CAST(count(DISTINCT id) AS BIGINT) AS events
FROM lifecycle_events
GROUP BY 1, 2

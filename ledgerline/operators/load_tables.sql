-- Rows read and distinct non-NULL ids of each table.
SELECT 'plans' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids FROM plans
UNION ALL SELECT 'customers', count(*), count(DISTINCT id) FROM customers
UNION ALL SELECT 'subscriptions', count(*), count(DISTINCT id) FROM subscriptions
UNION ALL SELECT 'invoices', count(*), count(DISTINCT id) FROM invoices
UNION ALL SELECT 'payments', count(*), count(DISTINCT id) FROM payments
UNION ALL SELECT 'lifecycle_events', count(*), count(DISTINCT id) FROM lifecycle_events
UNION ALL SELECT 'plan_changes', count(*), count(DISTINCT id) FROM plan_changes

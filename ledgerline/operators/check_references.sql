-- Rows whose non-NULL foreign key matches no id of the referenced table.
SELECT 'subscriptions' AS table_name, 'customer_id' AS column_name,
       CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)) AS BIGINT) AS orphans
FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'plan_id' AS column_name,
       CAST(count(*) FILTER (WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT id FROM plans WHERE id IS NOT NULL)) AS BIGINT) AS orphans
FROM subscriptions
UNION ALL
SELECT 'invoices' AS table_name, 'subscription_id' AS column_name,
       CAST(count(*) FILTER (WHERE subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT id FROM subscriptions WHERE id IS NOT NULL)) AS BIGINT) AS orphans
FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'customer_id' AS column_name,
       CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)) AS BIGINT) AS orphans
FROM invoices
UNION ALL
SELECT 'payments' AS table_name, 'invoice_id' AS column_name,
       CAST(count(*) FILTER (WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoices WHERE id IS NOT NULL)) AS BIGINT) AS orphans
FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'customer_id' AS column_name,
       CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)) AS BIGINT) AS orphans
FROM payments
UNION ALL
SELECT 'lifecycle_events' AS table_name, 'customer_id' AS column_name,
       CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)) AS BIGINT) AS orphans
FROM lifecycle_events
UNION ALL
SELECT 'lifecycle_events' AS table_name, 'old_plan_id' AS column_name,
       CAST(count(*) FILTER (WHERE old_plan_id IS NOT NULL AND old_plan_id NOT IN (SELECT id FROM plans WHERE id IS NOT NULL)) AS BIGINT) AS orphans
FROM lifecycle_events
UNION ALL
SELECT 'lifecycle_events' AS table_name, 'new_plan_id' AS column_name,
       CAST(count(*) FILTER (WHERE new_plan_id IS NOT NULL AND new_plan_id NOT IN (SELECT id FROM plans WHERE id IS NOT NULL)) AS BIGINT) AS orphans
FROM lifecycle_events
UNION ALL
SELECT 'plan_changes' AS table_name, 'subscription_id' AS column_name,
       CAST(count(*) FILTER (WHERE subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT id FROM subscriptions WHERE id IS NOT NULL)) AS BIGINT) AS orphans
FROM plan_changes
UNION ALL
SELECT 'plan_changes' AS table_name, 'customer_id' AS column_name,
       CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)) AS BIGINT) AS orphans
FROM plan_changes
UNION ALL
SELECT 'plan_changes' AS table_name, 'old_plan_id' AS column_name,
       CAST(count(*) FILTER (WHERE old_plan_id IS NOT NULL AND old_plan_id NOT IN (SELECT id FROM plans WHERE id IS NOT NULL)) AS BIGINT) AS orphans
FROM plan_changes
UNION ALL
SELECT 'plan_changes' AS table_name, 'new_plan_id' AS column_name,
       CAST(count(*) FILTER (WHERE new_plan_id IS NOT NULL AND new_plan_id NOT IN (SELECT id FROM plans WHERE id IS NOT NULL)) AS BIGINT) AS orphans
FROM plan_changes

-- NULL count of every column the source schema declares NOT NULL.
SELECT 'plans' AS table_name, 'id' AS column_name, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS violations FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'price_monthly' AS column_name, CAST(count(*) FILTER (WHERE price_monthly IS NULL) AS BIGINT) AS violations FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'price_annual' AS column_name, CAST(count(*) FILTER (WHERE price_annual IS NULL) AS BIGINT) AS violations FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'max_seats' AS column_name, CAST(count(*) FILTER (WHERE max_seats IS NULL) AS BIGINT) AS violations FROM plans
UNION ALL
SELECT 'customers' AS table_name, 'id' AS column_name, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'subscriptions' AS table_name, 'id' AS column_name, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'plan_id' AS column_name, CAST(count(*) FILTER (WHERE plan_id IS NULL) AS BIGINT) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'billing_cycle' AS column_name, CAST(count(*) FILTER (WHERE billing_cycle IS NULL) AS BIGINT) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'started_at' AS column_name, CAST(count(*) FILTER (WHERE started_at IS NULL) AS BIGINT) AS violations FROM subscriptions
UNION ALL
SELECT 'invoices' AS table_name, 'id' AS column_name, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'subscription_id' AS column_name, CAST(count(*) FILTER (WHERE subscription_id IS NULL) AS BIGINT) AS violations FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'amount' AS column_name, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS violations FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'currency' AS column_name, CAST(count(*) FILTER (WHERE currency IS NULL) AS BIGINT) AS violations FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS violations FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'period_start' AS column_name, CAST(count(*) FILTER (WHERE period_start IS NULL) AS BIGINT) AS violations FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'period_end' AS column_name, CAST(count(*) FILTER (WHERE period_end IS NULL) AS BIGINT) AS violations FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS violations FROM invoices
UNION ALL
SELECT 'payments' AS table_name, 'id' AS column_name, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'invoice_id' AS column_name, CAST(count(*) FILTER (WHERE invoice_id IS NULL) AS BIGINT) AS violations FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'amount' AS column_name, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS violations FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS violations FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'processed_at' AS column_name, CAST(count(*) FILTER (WHERE processed_at IS NULL) AS BIGINT) AS violations FROM payments
UNION ALL
SELECT 'lifecycle_events' AS table_name, 'id' AS column_name, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM lifecycle_events
UNION ALL
SELECT 'lifecycle_events' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM lifecycle_events
UNION ALL
SELECT 'lifecycle_events' AS table_name, 'event_type' AS column_name, CAST(count(*) FILTER (WHERE event_type IS NULL) AS BIGINT) AS violations FROM lifecycle_events
UNION ALL
SELECT 'lifecycle_events' AS table_name, 'occurred_at' AS column_name, CAST(count(*) FILTER (WHERE occurred_at IS NULL) AS BIGINT) AS violations FROM lifecycle_events
UNION ALL
SELECT 'plan_changes' AS table_name, 'id' AS column_name, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM plan_changes
UNION ALL
SELECT 'plan_changes' AS table_name, 'subscription_id' AS column_name, CAST(count(*) FILTER (WHERE subscription_id IS NULL) AS BIGINT) AS violations FROM plan_changes
UNION ALL
SELECT 'plan_changes' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM plan_changes
UNION ALL
SELECT 'plan_changes' AS table_name, 'old_plan_id' AS column_name, CAST(count(*) FILTER (WHERE old_plan_id IS NULL) AS BIGINT) AS violations FROM plan_changes
UNION ALL
SELECT 'plan_changes' AS table_name, 'new_plan_id' AS column_name, CAST(count(*) FILTER (WHERE new_plan_id IS NULL) AS BIGINT) AS violations FROM plan_changes
UNION ALL
SELECT 'plan_changes' AS table_name, 'changed_at' AS column_name, CAST(count(*) FILTER (WHERE changed_at IS NULL) AS BIGINT) AS violations FROM plan_changes

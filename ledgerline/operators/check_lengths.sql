-- Text longer than its declared length and money outside NUMERIC(10,2).
SELECT 'customers' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE length(name) > 255) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, CAST(count(*) FILTER (WHERE length(email) > 255) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'country' AS column_name, CAST(count(*) FILTER (WHERE length(country) > 2) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'plans' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE length(name) > 100) AS BIGINT) AS violations FROM plans
UNION ALL
SELECT 'subscriptions' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE length(status) > 20) AS BIGINT) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'billing_cycle' AS column_name, CAST(count(*) FILTER (WHERE length(billing_cycle) > 10) AS BIGINT) AS violations FROM subscriptions
UNION ALL
SELECT 'invoices' AS table_name, 'currency' AS column_name, CAST(count(*) FILTER (WHERE length(currency) > 3) AS BIGINT) AS violations FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE length(status) > 10) AS BIGINT) AS violations FROM invoices
UNION ALL
SELECT 'payments' AS table_name, 'payment_method' AS column_name, CAST(count(*) FILTER (WHERE length(payment_method) > 20) AS BIGINT) AS violations FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE length(status) > 15) AS BIGINT) AS violations FROM payments
UNION ALL
SELECT 'lifecycle_events' AS table_name, 'event_type' AS column_name, CAST(count(*) FILTER (WHERE length(event_type) > 20) AS BIGINT) AS violations FROM lifecycle_events
UNION ALL
SELECT 'plans' AS table_name, 'price_monthly' AS column_name, CAST(count(*) FILTER (WHERE abs(price_monthly) >= 100000000) AS BIGINT) AS violations FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'price_annual' AS column_name, CAST(count(*) FILTER (WHERE abs(price_annual) >= 100000000) AS BIGINT) AS violations FROM plans
UNION ALL
SELECT 'invoices' AS table_name, 'amount' AS column_name, CAST(count(*) FILTER (WHERE abs(amount) >= 100000000) AS BIGINT) AS violations FROM invoices
UNION ALL
SELECT 'payments' AS table_name, 'amount' AS column_name, CAST(count(*) FILTER (WHERE abs(amount) >= 100000000) AS BIGINT) AS violations FROM payments

-- Distinct values outside each enumerated domain, with their row counts.
SELECT 'subscriptions' AS table_name, 'status' AS column_name, status AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM subscriptions WHERE status IS NOT NULL AND status NOT IN ('active', 'cancelled', 'paused', 'trialing') GROUP BY status
UNION ALL
SELECT 'subscriptions' AS table_name, 'billing_cycle' AS column_name, billing_cycle AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM subscriptions WHERE billing_cycle IS NOT NULL AND billing_cycle NOT IN ('monthly', 'annual') GROUP BY billing_cycle
UNION ALL
SELECT 'invoices' AS table_name, 'status' AS column_name, status AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM invoices WHERE status IS NOT NULL AND status NOT IN ('paid', 'unpaid', 'void') GROUP BY status
UNION ALL
SELECT 'payments' AS table_name, 'payment_method' AS column_name, payment_method AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM payments WHERE payment_method IS NOT NULL AND payment_method NOT IN ('card', 'eft', 'paypal') GROUP BY payment_method
UNION ALL
SELECT 'payments' AS table_name, 'status' AS column_name, status AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM payments WHERE status IS NOT NULL AND status NOT IN ('succeeded', 'failed', 'refunded') GROUP BY status
UNION ALL
SELECT 'lifecycle_events' AS table_name, 'event_type' AS column_name, event_type AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM lifecycle_events WHERE event_type IS NOT NULL AND event_type NOT IN ('signup', 'upgrade', 'downgrade', 'churn', 'reactivate', 'trial_start', 'trial_end') GROUP BY event_type

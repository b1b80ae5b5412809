-- Past cancellations labelled involuntary when the customer has any unpaid invoice.
SELECT
    s.id AS subscription_id,
    s.customer_id,
    s.cancelled_at AT TIME ZONE 'UTC' AS cancelled_at,
    CASE WHEN EXISTS (SELECT 1 FROM invoices i WHERE i.customer_id = s.customer_id AND i.status = 'unpaid')
         THEN 'involuntary' ELSE 'voluntary' END AS reason,
    CASE WHEN EXISTS (SELECT 1 FROM invoices i WHERE i.customer_id = s.customer_id AND i.status = 'unpaid')
         THEN 'payment_failure' END AS cause
FROM subscriptions s
WHERE s.cancelled_at IS NOT NULL AND s.cancelled_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'

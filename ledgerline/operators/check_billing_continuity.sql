-- Gaps and overlaps between consecutive regular billing periods of a subscription.
WITH r AS (
    SELECT DISTINCT id, subscription_id, period_start, period_end FROM invoices
    WHERE period_end - period_start IN (30, 365)
),
pairs AS (
    SELECT subscription_id, id AS previous_invoice_id, period_end AS previous_end,
           lead(id) OVER w AS next_invoice_id, lead(period_start) OVER w AS next_start
    FROM r
    WINDOW w AS (PARTITION BY subscription_id ORDER BY period_start, id)
)
SELECT subscription_id, previous_invoice_id, next_invoice_id,
       CAST(next_start - previous_end AS INTEGER) AS gap_days
FROM pairs
WHERE next_invoice_id IS NOT NULL AND next_start <> previous_end

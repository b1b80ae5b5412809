-- Customer ids sharing a mailbox once surrounding white space, Unicode form and case
-- are ignored.
WITH k AS (
    SELECT lower(nfc_normalize(regexp_replace(email, '^\s+|\s+$', '', 'g'))) AS email_key, id, created_at
    FROM customers WHERE email IS NOT NULL
)
SELECT email_key,
       CAST(count(DISTINCT id) AS BIGINT) AS customers,
       list_sort(list_distinct(list(id))) AS customer_ids,
       min(created_at) AT TIME ZONE 'UTC' AS first_created_at
FROM k
GROUP BY email_key
HAVING count(DISTINCT id) >= 2

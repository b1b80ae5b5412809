-- Values held by more than one row in every id, customers.email and plans.name.
SELECT 'plans' AS table_name, 'id' AS column_name,
       CAST(count(*) AS BIGINT) AS duplicate_values, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_involved
FROM (SELECT id, count(*) AS n FROM plans WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'customers' AS table_name, 'id' AS column_name,
       CAST(count(*) AS BIGINT) AS duplicate_values, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_involved
FROM (SELECT id, count(*) AS n FROM customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'subscriptions' AS table_name, 'id' AS column_name,
       CAST(count(*) AS BIGINT) AS duplicate_values, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_involved
FROM (SELECT id, count(*) AS n FROM subscriptions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'invoices' AS table_name, 'id' AS column_name,
       CAST(count(*) AS BIGINT) AS duplicate_values, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_involved
FROM (SELECT id, count(*) AS n FROM invoices WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'payments' AS table_name, 'id' AS column_name,
       CAST(count(*) AS BIGINT) AS duplicate_values, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_involved
FROM (SELECT id, count(*) AS n FROM payments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'lifecycle_events' AS table_name, 'id' AS column_name,
       CAST(count(*) AS BIGINT) AS duplicate_values, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_involved
FROM (SELECT id, count(*) AS n FROM lifecycle_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'plan_changes' AS table_name, 'id' AS column_name,
       CAST(count(*) AS BIGINT) AS duplicate_values, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_involved
FROM (SELECT id, count(*) AS n FROM plan_changes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name,
       CAST(count(*) AS BIGINT) AS duplicate_values, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_involved
FROM (SELECT email, count(*) AS n FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
UNION ALL
SELECT 'plans' AS table_name, 'name' AS column_name,
       CAST(count(*) AS BIGINT) AS duplicate_values, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_involved
FROM (SELECT name, count(*) AS n FROM plans WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)

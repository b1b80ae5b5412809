-- The 100 largest customers by collected revenue with share and cumulative share.
WITH per AS (
    SELECT customer_id, CAST(sum(amount) * 100 AS HUGEINT) AS c
    FROM (SELECT DISTINCT id, customer_id, amount FROM payments WHERE status = 'succeeded')
    GROUP BY customer_id
),
total AS (SELECT sum(c) AS t FROM per),
ranked AS (
    SELECT p.customer_id, p.c,
           row_number() OVER (ORDER BY p.c DESC, p.customer_id) AS rank,
           sum(p.c) OVER (ORDER BY p.c DESC, p.customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM per p
)
SELECT
    CAST(r.rank AS INTEGER) AS rank,
    r.customer_id,
    cu.name,
    CAST(CAST(r.c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(20, 2)) AS collected,
    CAST(CAST((2 * r.c * 10000 + t.t) // (2 * t.t) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(7, 2)) AS share_pct,
    CAST(CAST((2 * r.run * 10000 + t.t) // (2 * t.t) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(7, 2)) AS cumulative_pct
FROM ranked r CROSS JOIN total t LEFT JOIN customers cu ON cu.id = r.customer_id
WHERE r.rank <= 100
ORDER BY rank

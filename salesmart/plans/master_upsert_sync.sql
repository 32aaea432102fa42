-- Branch and product replicas after the nightly upsert.
SELECT 'branches' AS "table", id, name, updated_at FROM branches WHERE updated_at <= TIMESTAMP '2026-07-01 00:00:00'
UNION ALL
SELECT 'products', id, name, updated_at FROM products WHERE updated_at <= TIMESTAMP '2026-07-01 00:00:00'

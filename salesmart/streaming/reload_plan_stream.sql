WITH changes AS (
  SELECT 'shop_orders' AS name, true AS bounded, created_at, updated_at FROM shop_orders
  UNION ALL
  SELECT 'order_lines' AS name, true AS bounded, created_at, updated_at FROM order_lines
  UNION ALL
  SELECT 'order_returns' AS name, true AS bounded, created_at, updated_at FROM order_returns
  UNION ALL
  SELECT 'delivery_receipts' AS name, true AS bounded, created_at, updated_at FROM delivery_receipts
  UNION ALL
  SELECT 'visit_items' AS name, false AS bounded, created_at, updated_at FROM visit_items
  UNION ALL
  SELECT 'followups' AS name, false AS bounded, created_at, updated_at FROM followups
), runs AS (
  SELECT *, date_trunc('day', updated_at) + INTERVAL (n) DAY AS run_at
  FROM changes, (VALUES (0), (1)) AS nights(n)
)
SELECT name AS "table", run_at::TIMESTAMP AS run_at, created_at::DATE AS day,
       min(updated_at) AS first_change, max(updated_at) AS last_change
FROM runs
WHERE updated_at BETWEEN run_at - INTERVAL 1 DAY AND run_at
  AND (NOT bounded OR created_at BETWEEN run_at - INTERVAL 45 DAY AND run_at)
GROUP BY ALL

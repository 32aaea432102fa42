-- Creation days to reload per day-replicated table for a run at 2026-07-01; look-back floor 45 days.
SELECT 'shop_orders' AS "table", day, rows FROM (SELECT CAST(created_at AS DATE) AS day, count(*) AS rows FROM shop_orders WHERE updated_at BETWEEN TIMESTAMP '2026-06-30 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00' AND created_at BETWEEN TIMESTAMP '2026-05-17 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00' GROUP BY 1)
UNION ALL
SELECT 'order_lines' AS "table", day, rows FROM (SELECT CAST(created_at AS DATE) AS day, count(*) AS rows FROM order_lines WHERE updated_at BETWEEN TIMESTAMP '2026-06-30 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00' AND created_at BETWEEN TIMESTAMP '2026-05-17 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00' GROUP BY 1)
UNION ALL
SELECT 'order_returns' AS "table", day, rows FROM (SELECT CAST(created_at AS DATE) AS day, count(*) AS rows FROM order_returns WHERE updated_at BETWEEN TIMESTAMP '2026-06-30 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00' AND created_at BETWEEN TIMESTAMP '2026-05-17 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00' GROUP BY 1)
UNION ALL
SELECT 'delivery_receipts' AS "table", day, rows FROM (SELECT CAST(created_at AS DATE) AS day, count(*) AS rows FROM delivery_receipts WHERE updated_at BETWEEN TIMESTAMP '2026-06-30 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00' AND created_at BETWEEN TIMESTAMP '2026-05-17 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00' GROUP BY 1)
UNION ALL
SELECT 'visit_items' AS "table", day, rows FROM (SELECT CAST(created_at AS DATE) AS day, count(*) AS rows FROM visit_items WHERE updated_at BETWEEN TIMESTAMP '2026-06-30 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00' GROUP BY 1)
UNION ALL
SELECT 'followups' AS "table", day, rows FROM (SELECT CAST(created_at AS DATE) AS day, count(*) AS rows FROM followups WHERE updated_at BETWEEN TIMESTAMP '2026-06-30 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00' GROUP BY 1)

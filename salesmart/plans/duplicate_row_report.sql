-- Rows, distinct ids, exact repeats and superseded versions of each change-feed table.
SELECT 'stores' AS "table", count(*) AS rows, count(DISTINCT id) AS ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)) - count(DISTINCT id) AS superseded FROM stores
UNION ALL
SELECT 'shop_orders', count(*), count(DISTINCT id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) - count(DISTINCT id) FROM shop_orders
UNION ALL
SELECT 'order_lines', count(*), count(DISTINCT id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) - count(DISTINCT id) FROM order_lines
UNION ALL
SELECT 'visit_items', count(*), count(DISTINCT id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM visit_items)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM visit_items)) - count(DISTINCT id) FROM visit_items

-- Replays every midnight run up to 2026-11-01 and lists the days changed after the last run that reloaded them.
WITH src AS (
    SELECT 'shop_orders' AS t, id, created_at, updated_at FROM shop_orders
    UNION ALL SELECT 'order_lines', id, created_at, updated_at FROM order_lines
    UNION ALL SELECT 'order_returns', id, created_at, updated_at FROM order_returns
    UNION ALL SELECT 'delivery_receipts', id, created_at, updated_at FROM delivery_receipts
), known AS (
    SELECT *, CAST(created_at AS DATE) AS day FROM src WHERE updated_at <= TIMESTAMP '2026-11-01'
), runs AS (
    SELECT unnest(generate_series((SELECT date_trunc('day', min(updated_at)) FROM known), TIMESTAMP '2026-11-01',
                                  INTERVAL 1 DAY)) AS r
), reloads AS (
    SELECT t, day, max(r) AS last_reload
    FROM known JOIN runs ON r >= updated_at AND r <= updated_at + INTERVAL 1 DAY
    WHERE created_at BETWEEN r - INTERVAL 45 DAY AND r
    GROUP BY t, day
)
SELECT k.t AS "table", k.day, last_reload, count(DISTINCT id) AS ids,
       count(DISTINCT id) FILTER (last_reload IS NULL OR updated_at > last_reload) AS stale
FROM known k LEFT JOIN reloads l ON l.t = k.t AND l.day = k.day
GROUP BY k.t, k.day, last_reload
HAVING count(*) FILTER (last_reload IS NULL OR updated_at > last_reload) > 0

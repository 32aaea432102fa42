-- June 2026 lifecycle labels with the primary role of the first and last rep.
WITH o AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), s AS (
  SELECT * FROM o WHERE settlement_time IS NOT NULL AND settlement_time < TIMESTAMP '2026-07-01'
), ev AS (
  SELECT store_id, min(settlement_time) AS first_order_time,
    max((settlement_time, id, serviceman_id)) FILTER (WHERE settlement_time < TIMESTAMP '2026-06-01') AS b,
    min((settlement_time, id, serviceman_id, dc_id)) FILTER (WHERE settlement_time >= TIMESTAMP '2026-06-01') AS f,
    max((settlement_time, id, serviceman_id, dc_id)) FILTER (WHERE settlement_time >= TIMESTAMP '2026-06-01') AS l
  FROM s GROUP BY store_id
), events AS (
  SELECT store_id, first_order_time, b[1] AS month_before_order_time, b[3] AS month_before_serviceman_id,
         f[1] AS month_first_order_time, f[3] AS month_first_serviceman_id, f[4] AS month_first_dc_id,
         l[1] AS month_last_order_time, l[3] AS month_last_serviceman_id, l[4] AS month_last_dc_id,
         CAST(date_diff('day', CAST(b[1] AS DATE), CAST(f[1] AS DATE)) AS INTEGER) AS interval_days
  FROM ev
), roles AS (
  SELECT id, CASE WHEN list_contains(role_ids, 37) THEN 37 WHEN list_contains(role_ids, 79) THEN 79
                  ELSE list_max(role_ids) END AS primary_role,
         CASE WHEN len(list_distinct(role_ids)) > 0
              THEN array_to_string(list_sort(list_distinct(role_ids)), ',') END AS roles
  FROM employees
)
, lab AS (
  SELECT store_id,
    CASE WHEN month_before_order_time IS NULL AND month_first_order_time IS NOT NULL THEN 'first_order'
         WHEN interval_days BETWEEN 30 AND 89 AND month_before_serviceman_id <> month_first_serviceman_id
              THEN 'won_back_30_other_rep'
         WHEN interval_days >= 90 THEN 'won_back_90'
         WHEN month_first_order_time IS NULL
              AND date_diff('day', CAST(month_before_order_time AS DATE), DATE '2026-06-30') BETWEEN 30 AND 89
              THEN 'lapsed_30'
         WHEN month_first_order_time IS NULL
              AND date_diff('day', CAST(month_before_order_time AS DATE), DATE '2026-06-30') >= 90 THEN 'lapsed_90'
    END AS label,
    date_diff('day', CAST(month_before_order_time AS DATE), DATE '2026-06-30') AS idle,
    CASE WHEN month_first_order_time IS NULL THEN month_before_serviceman_id ELSE month_first_serviceman_id END AS first_serviceman_id,
    CASE WHEN month_last_order_time IS NULL THEN month_before_serviceman_id ELSE month_last_serviceman_id END AS last_serviceman_id
  FROM events
)
SELECT lab.store_id, label, CAST(CASE WHEN label LIKE 'lapsed%' THEN idle END AS INTEGER) AS lapsed_days,
       first_serviceman_id, r1.primary_role AS first_role, last_serviceman_id, r2.primary_role AS last_role
FROM lab LEFT JOIN roles r1 ON r1.id = first_serviceman_id LEFT JOIN roles r2 ON r2.id = last_serviceman_id
WHERE label IS NOT NULL

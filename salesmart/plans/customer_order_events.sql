-- Per customer: first-ever settled order, last before June 2026, first and last within June.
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
)
SELECT * FROM events

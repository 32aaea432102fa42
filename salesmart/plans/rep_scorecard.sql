-- Weekly rep scorecard for T = 2026-07-01: last week [T-15, T-7), this week [T-7, T+1), yesterday [T-1, T).
WITH o AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), l AS (
  SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), ledger AS (
  SELECT o.serviceman_id, o.settlement_time AS ts,
         l.real_unit_price * coalesce(l.real_ud_quantity, 0) AS value,
         (l.real_unit_price - l.unit_cost) * coalesce(l.real_ud_quantity, 0) AS profit
  FROM l JOIN o ON l.parent_id = o.id WHERE o.settlement_time IS NOT NULL
  UNION ALL
  SELECT o.serviceman_id, r.settlement_time,
         -(r.money - r.deposit * r.deposit_quantity),
         -(r.ud_quantity * (r.unit_price - r.unit_cost))
  FROM order_returns r LEFT JOIN o ON o.id = r.order_id
  WHERE r.settlement_time IS NOT NULL
    AND r.status NOT IN ('retDc', 'dcRet', 'created', 'confirmed', 'audited', 'rejected')
), money AS (
  SELECT serviceman_id,
    sum(value) FILTER (WHERE ts >= TIMESTAMP '2026-06-16' AND ts < TIMESTAMP '2026-06-24') AS lw_v,
    sum(value) FILTER (WHERE ts >= TIMESTAMP '2026-06-24' AND ts < TIMESTAMP '2026-07-02') AS tw_v,
    sum(profit) FILTER (WHERE ts >= TIMESTAMP '2026-06-16' AND ts < TIMESTAMP '2026-06-24') AS lw_p,
    sum(profit) FILTER (WHERE ts >= TIMESTAMP '2026-06-24' AND ts < TIMESTAMP '2026-07-02') AS tw_p,
    sum(value) FILTER (WHERE ts >= TIMESTAMP '2026-06-30' AND ts < TIMESTAMP '2026-07-01') AS y_v
  FROM ledger GROUP BY serviceman_id
), v AS (
  SELECT visitor AS serviceman_id, visit_time AS ts FROM (
    SELECT * FROM visit_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
  UNION ALL
  SELECT principal_id, link_time FROM followups WHERE link_type = 'OFFLINE'
), visits AS (
  SELECT serviceman_id,
    count(*) FILTER (WHERE ts >= TIMESTAMP '2026-06-16' AND ts < TIMESTAMP '2026-06-24') AS lw,
    count(*) FILTER (WHERE ts >= TIMESTAMP '2026-06-24' AND ts < TIMESTAMP '2026-07-02') AS tw,
    count(*) FILTER (WHERE ts >= TIMESTAMP '2026-06-30' AND ts < TIMESTAMP '2026-07-01') AS y
  FROM v GROUP BY serviceman_id
), s AS (
  SELECT * FROM stores QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), regs AS (
  SELECT serviceman_id,
    count(*) FILTER (WHERE created_at >= TIMESTAMP '2026-06-16' AND created_at < TIMESTAMP '2026-06-24') AS lw,
    count(*) FILTER (WHERE created_at >= TIMESTAMP '2026-06-24' AND created_at < TIMESTAMP '2026-07-02') AS tw,
    count(*) FILTER (WHERE created_at >= TIMESTAMP '2026-06-30' AND created_at < TIMESTAMP '2026-07-01') AS y
  FROM s GROUP BY serviceman_id
), subs AS (
  SELECT sub_id, min(sub_name) AS sub_name FROM branches GROUP BY sub_id
)
SELECT subs.sub_name AS subsidiary, e.id AS serviceman_id, e.name AS serviceman_name,
  CAST(coalesce(lw_v, 0) AS DECIMAL(18,2)) AS last_week_value,
  CAST(coalesce(tw_v, 0) AS DECIMAL(18,2)) AS this_week_value,
  CAST(coalesce(tw_v, 0) AS DECIMAL(18,2)) - CAST(coalesce(lw_v, 0) AS DECIMAL(18,2)) AS value_diff,
  CAST(coalesce(lw_p, 0) AS DECIMAL(18,2)) AS last_week_profit,
  CAST(coalesce(tw_p, 0) AS DECIMAL(18,2)) AS this_week_profit,
  CAST(coalesce(tw_p, 0) AS DECIMAL(18,2)) - CAST(coalesce(lw_p, 0) AS DECIMAL(18,2)) AS profit_diff,
  CAST(coalesce(y_v, 0) AS DECIMAL(18,2)) AS yesterday_value,
  CAST(coalesce(visits.lw, 0) AS BIGINT) AS last_week_visits,
  CAST(coalesce(visits.tw, 0) AS BIGINT) AS this_week_visits,
  CAST(coalesce(visits.y, 0) AS BIGINT) AS yesterday_visits,
  CAST(coalesce(regs.lw, 0) AS BIGINT) AS last_week_registrations,
  CAST(coalesce(regs.tw, 0) AS BIGINT) AS this_week_registrations,
  CAST(coalesce(regs.y, 0) AS BIGINT) AS yesterday_registrations
FROM employees e
LEFT JOIN subs ON subs.sub_id = e.sub_id
LEFT JOIN money ON money.serviceman_id = e.id
LEFT JOIN visits ON visits.serviceman_id = e.id
LEFT JOIN regs ON regs.serviceman_id = e.id
WHERE e.status = 'enabled' AND list_contains(e.role_ids, 3)

-- Net value and profit per branch and settlement day, with distinct orders and customers of sale rows.
WITH o AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), l AS (
  SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), ledger AS (
  SELECT 'sale' AS kind, l.id AS source_id, l.parent_id AS order_id, o.store_id, o.dc_id, o.serviceman_id,
         l.product_id, p.first_cate_id, o.settlement_time,
         CAST(l.real_unit_price * coalesce(l.real_ud_quantity, 0) AS DECIMAL(18,2)) AS value,
         CAST((l.real_unit_price - l.unit_cost) * coalesce(l.real_ud_quantity, 0) AS DECIMAL(18,2)) AS profit,
         coalesce(l.real_ud_quantity, 0) AS quantity, CAST(NULL AS VARCHAR) AS note
  FROM l JOIN o ON l.parent_id = o.id LEFT JOIN products p ON p.id = l.product_id
  WHERE o.settlement_time IS NOT NULL
  UNION ALL
  SELECT 'return', r.id, r.order_id, o.store_id, o.dc_id, o.serviceman_id, r.product_id, p.first_cate_id,
         r.settlement_time,
         CAST(-(r.money - r.deposit * r.deposit_quantity) AS DECIMAL(18,2)),
         CAST(-(r.ud_quantity * (r.unit_price - r.unit_cost)) AS DECIMAL(18,2)),
         r.ud_quantity, r.note
  FROM order_returns r LEFT JOIN o ON o.id = r.order_id LEFT JOIN products p ON p.id = r.product_id
  WHERE r.settlement_time IS NOT NULL
    AND r.status NOT IN ('retDc', 'dcRet', 'created', 'confirmed', 'audited', 'rejected')
)
SELECT g.dc_id, b.name AS branch, g.day, g.value, g.profit, g.orders, g.customers
FROM (
  SELECT dc_id, CAST(settlement_time AS DATE) AS day, CAST(sum(value) AS DECIMAL(18,2)) AS value,
         CAST(sum(profit) AS DECIMAL(18,2)) AS profit,
         count(DISTINCT order_id) FILTER (WHERE kind = 'sale') AS orders,
         count(DISTINCT store_id) FILTER (WHERE kind = 'sale') AS customers
  FROM ledger GROUP BY ALL
) g LEFT JOIN branches b ON b.id = g.dc_id

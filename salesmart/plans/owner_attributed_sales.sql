-- June 2026 sales and profit booked by each in-scope customer's current rep, with the margin label.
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
  WHERE o.settlement_time IS NOT NULL AND o.settlement_time >= TIMESTAMP '2026-06-01' AND o.settlement_time < TIMESTAMP '2026-07-01'
  UNION ALL
  SELECT 'return', r.id, r.order_id, o.store_id, o.dc_id, o.serviceman_id, r.product_id, p.first_cate_id,
         r.settlement_time,
         CAST(-(r.money - r.deposit * r.deposit_quantity) AS DECIMAL(18,2)),
         CAST(-(r.ud_quantity * (r.unit_price - r.unit_cost)) AS DECIMAL(18,2)),
         r.ud_quantity, r.note
  FROM order_returns r LEFT JOIN o ON o.id = r.order_id LEFT JOIN products p ON p.id = r.product_id
  WHERE r.settlement_time >= TIMESTAMP '2026-06-01' AND r.settlement_time < TIMESTAMP '2026-07-01'
    AND r.status NOT IN ('retDc', 'dcRet', 'created', 'confirmed', 'audited', 'rejected')
), daily AS (
  SELECT CAST(settlement_time AS DATE) AS settlement_day, store_id, product_id, dc_id, serviceman_id,
         max(first_cate_id) AS first_cate_id,
         CAST(sum(CASE WHEN kind = 'sale' THEN value ELSE 0 END) AS DECIMAL(18,2)) AS sales_value,
         CAST(sum(CASE WHEN kind = 'return' THEN -value ELSE 0 END) AS DECIMAL(18,2)) AS return_value,
         CAST(sum(profit) AS DECIMAL(18,2)) AS profit
  FROM ledger GROUP BY ALL
), s AS (
  SELECT * FROM stores QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), base AS (
  SELECT b.sub_name AS subsidiary, b.regional_name AS region, b.name AS branch, e.id AS serviceman_id,
         e.name AS serviceman_name, array_to_string(list_sort(list_distinct(e.role_ids)), ',') AS roles,
         s.id AS store_id, s.name AS store_name, s.level,
         CASE WHEN len(list_filter(list_distinct([t.type_name FOR t IN s.tags]), lambda x: x IS NOT NULL)) > 0 THEN
           array_to_string(list_sort(list_filter(list_distinct([t.type_name FOR t IN s.tags]), lambda x: x IS NOT NULL)), ',') END AS tag_types,
         CASE WHEN len(list_filter(list_distinct([t.tag_name FOR t IN s.tags]), lambda x: x IS NOT NULL)) > 0 THEN
           array_to_string(list_sort(list_filter(list_distinct([t.tag_name FOR t IN s.tags]), lambda x: x IS NOT NULL)), ',') END AS tags
  FROM s JOIN employees e ON e.id = s.serviceman_id AND e.status = 'enabled' AND list_contains(e.role_ids, 3)
  LEFT JOIN branches b ON b.id = s.dc_id
  WHERE s.status = 'ACTIVATION' AND s.flow_type = 'ACTIVE' AND s.enable = 1 AND s.business_type <> 'CLOSE'
)
, booked AS (
  SELECT store_id, serviceman_id, sum(sales_value) AS s, sum(profit) AS p FROM daily GROUP BY ALL
), j AS (
  SELECT base.store_id, base.serviceman_id, CAST(nullif(s, 0) AS DECIMAL(18,2)) AS sales,
         CAST(nullif(p, 0) AS DECIMAL(18,2)) AS profit
  FROM base LEFT JOIN booked ON booked.store_id = base.store_id AND booked.serviceman_id = base.serviceman_id
)
SELECT store_id, serviceman_id, sales, profit,
  CASE WHEN profit > 0 AND sales > 0
       THEN CAST(CAST(CAST(profit AS DECIMAL(20,2)) * 100 / CAST(sales AS DECIMAL(20,2)) AS DECIMAL(20,2)) AS VARCHAR) || '%' END AS margin
FROM j

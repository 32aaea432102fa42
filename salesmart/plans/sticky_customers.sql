-- June 2026 sticky customers: 8 active days, 5 categories and the subsidiary's spend threshold.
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
)
, s AS (
  SELECT * FROM stores QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), per AS (
  SELECT store_id,
    count(DISTINCT settlement_day) FILTER (WHERE sales_value - return_value > 0) AS active_days,
    count(DISTINCT first_cate_id) FILTER (WHERE sales_value - return_value > 0) AS categories,
    CAST(sum(sales_value) AS DECIMAL(18,2)) AS sales
  FROM daily GROUP BY store_id
)
SELECT per.store_id, b.sub_id, active_days, categories, sales,
  CASE WHEN active_days >= 8 AND categories >= 5
        AND sales >= CASE b.sub_id WHEN 1 THEN 5000 WHEN 2 THEN 4000 WHEN 3 THEN 3000 END THEN TRUE END AS sticky
FROM per LEFT JOIN s ON s.id = per.store_id LEFT JOIN branches b ON b.id = s.dc_id

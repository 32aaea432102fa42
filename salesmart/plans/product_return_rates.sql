-- Returned share of each sold product's sales value, with the most frequent trimmed return note.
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
, totals AS (
  SELECT product_id, CAST(sum(value) FILTER (WHERE kind = 'sale') AS DECIMAL(18,2)) AS sales,
         CAST(coalesce(sum(-value) FILTER (WHERE kind = 'return'), 0) AS DECIMAL(18,2)) AS returns
  FROM ledger GROUP BY product_id HAVING count(*) FILTER (WHERE kind = 'sale') > 0
), reasons AS (
  SELECT product_id, trim(note, ' 	') AS reason, count(*) AS n FROM ledger
  WHERE kind = 'return' AND trim(note, ' 	') <> '' GROUP BY ALL
), top AS (
  SELECT product_id, reason FROM reasons
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, reason ASC) = 1
)
SELECT t.product_id, t.sales, t.returns,
       CASE WHEN t.sales > 0 THEN CAST(CAST(t.returns AS DECIMAL(38,12)) / t.sales AS DECIMAL(10,4)) END AS rate,
       top.reason AS top_reason
FROM totals t LEFT JOIN top ON top.product_id = t.product_id

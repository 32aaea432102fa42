-- Per branch and month: active customer-days and sales for each of the nine categories; zeros as NULL.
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
), daily AS (
  SELECT CAST(settlement_time AS DATE) AS settlement_day, store_id, product_id, dc_id, serviceman_id,
         max(first_cate_id) AS first_cate_id,
         CAST(sum(CASE WHEN kind = 'sale' THEN value ELSE 0 END) AS DECIMAL(18,2)) AS sales_value,
         CAST(sum(CASE WHEN kind = 'return' THEN -value ELSE 0 END) AS DECIMAL(18,2)) AS return_value,
         CAST(sum(profit) AS DECIMAL(18,2)) AS profit
  FROM ledger GROUP BY ALL
)
, pairs AS (
  SELECT dc_id, date_trunc('month', settlement_day)::DATE AS month, first_cate_id, store_id, settlement_day,
         bool_or(sales_value - return_value > 0) AS active, sum(sales_value) AS sales
  FROM daily GROUP BY ALL
), wide AS (
  SELECT dc_id, month,
    count(*) FILTER (WHERE first_cate_id = 1 AND active) AS o1, count(*) FILTER (WHERE first_cate_id = 2 AND active) AS o2,
    count(*) FILTER (WHERE first_cate_id = 3 AND active) AS o3, count(*) FILTER (WHERE first_cate_id = 4 AND active) AS o4,
    count(*) FILTER (WHERE first_cate_id = 5 AND active) AS o5, count(*) FILTER (WHERE first_cate_id = 6 AND active) AS o6,
    count(*) FILTER (WHERE first_cate_id = 7 AND active) AS o7, count(*) FILTER (WHERE first_cate_id = 8 AND active) AS o8,
    count(*) FILTER (WHERE first_cate_id = 9 AND active) AS o9,
    sum(sales) FILTER (WHERE first_cate_id = 1) AS s1, sum(sales) FILTER (WHERE first_cate_id = 2) AS s2,
    sum(sales) FILTER (WHERE first_cate_id = 3) AS s3, sum(sales) FILTER (WHERE first_cate_id = 4) AS s4,
    sum(sales) FILTER (WHERE first_cate_id = 5) AS s5, sum(sales) FILTER (WHERE first_cate_id = 6) AS s6,
    sum(sales) FILTER (WHERE first_cate_id = 7) AS s7, sum(sales) FILTER (WHERE first_cate_id = 8) AS s8,
    sum(sales) FILTER (WHERE first_cate_id = 9) AS s9
  FROM pairs GROUP BY ALL
)
SELECT dc_id, month, nullif(o1, 0), nullif(o2, 0), nullif(o3, 0), nullif(o4, 0), nullif(o5, 0), nullif(o6, 0),
       nullif(o7, 0), nullif(o8, 0), nullif(o9, 0),
       CAST(nullif(s1, 0) AS DECIMAL(18,2)), CAST(nullif(s2, 0) AS DECIMAL(18,2)), CAST(nullif(s3, 0) AS DECIMAL(18,2)),
       CAST(nullif(s4, 0) AS DECIMAL(18,2)), CAST(nullif(s5, 0) AS DECIMAL(18,2)), CAST(nullif(s6, 0) AS DECIMAL(18,2)),
       CAST(nullif(s7, 0) AS DECIMAL(18,2)), CAST(nullif(s8, 0) AS DECIMAL(18,2)), CAST(nullif(s9, 0) AS DECIMAL(18,2))
FROM wide

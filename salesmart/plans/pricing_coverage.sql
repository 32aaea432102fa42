-- Products on each customer's active price lists, and those of them sold or returned in June 2026.
WITH o AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), l AS (
  SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), sold AS (
  SELECT o.store_id, l.product_id FROM l JOIN o ON l.parent_id = o.id
  WHERE o.settlement_time >= TIMESTAMP '2026-06-01' AND o.settlement_time < TIMESTAMP '2026-07-01'
  UNION
  SELECT o.store_id, r.product_id FROM order_returns r LEFT JOIN o ON o.id = r.order_id
  WHERE r.settlement_time >= TIMESTAMP '2026-06-01' AND r.settlement_time < TIMESTAMP '2026-07-01'
    AND r.status NOT IN ('retDc', 'dcRet', 'created', 'confirmed', 'audited', 'rejected')
), priced AS (
  SELECT DISTINCT p.store_id, i.product_id FROM price_lists p JOIN price_list_items i ON i.parent_id = p.id
  WHERE p.status = 'START'
)
SELECT priced.store_id, count(priced.product_id) AS priced_products, count(sold.product_id) AS sold_products
FROM priced LEFT JOIN sold USING (store_id, product_id) GROUP BY priced.store_id

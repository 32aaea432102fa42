WITH orders_now AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lines_now AS (
  SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), priced AS (
  SELECT l.id, o.store_id, l.product_id, any_value(l.real_unit_price) AS paid, any_value(coalesce(l.real_ud_quantity, 0)) AS q,
         min(i.price) AS lowest, max(i.price) AS highest
  FROM lines_now l
  JOIN orders_now o ON o.id = l.parent_id AND o.settlement_time >= '2026-06-01' AND o.settlement_time < '2026-07-01'
  JOIN price_lists p ON p.store_id = o.store_id AND p.status = 'START'
  JOIN price_list_items i ON i.parent_id = p.id AND i.product_id = l.product_id AND i.price IS NOT NULL AND i.created_at <= o.created_at
  GROUP BY ALL
)
SELECT store_id, product_id, count(*) AS lines, count(*) FILTER (WHERE paid < lowest) AS below,
       count(*) FILTER (WHERE paid > highest) AS above,
       coalesce(sum((lowest - paid) * q) FILTER (WHERE paid < lowest), 0)::DECIMAL(18,2) AS undercharged,
       coalesce(sum((paid - highest) * q) FILTER (WHERE paid > highest), 0)::DECIMAL(18,2) AS overcharged
FROM priced GROUP BY ALL

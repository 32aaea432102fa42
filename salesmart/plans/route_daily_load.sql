WITH heads AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), items AS (
  SELECT *, coalesce(real_ud_quantity, 0) AS q
  FROM order_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), kept AS (
  SELECT h.id, h.store_id, h.delivery_time::DATE AS day, r.delivery_route_id
  FROM heads h LEFT JOIN store_routes r ON r.store_id = h.store_id
  WHERE h.status IN ('DELIVERED', 'RECEIVED', 'DONE') AND h.delivery_time IS NOT NULL
), weighed AS (
  SELECT i.parent_id, i.real_unit_price * i.q AS value,
         CASE WHEN p.ud = '斤' THEN round((i.q * 0.5)::DECIMAL(18,5), 4) ELSE round((i.q * p.weight)::DECIMAL(24,8), 4) END AS weight
  FROM items i LEFT JOIN products p ON p.id = i.product_id
), loads AS (
  SELECT parent_id, sum(weight) AS weight, count(*) FILTER (WHERE weight IS NULL) AS unweighed, sum(value) AS value
  FROM weighed GROUP BY parent_id
)
SELECT delivery_route_id, day, count(DISTINCT store_id) AS stops, count(*) AS orders,
       coalesce(sum(weight), 0)::DECIMAL(18,4) AS weight_kg, coalesce(sum(unweighed), 0)::BIGINT AS unweighed,
       round(coalesce(sum(value), 0), 2)::DECIMAL(18,2) AS value
FROM kept LEFT JOIN loads ON parent_id = id
GROUP BY ALL

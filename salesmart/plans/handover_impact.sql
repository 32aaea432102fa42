WITH versions AS (
  SELECT DISTINCT id, updated_at, serviceman_id FROM stores WHERE serviceman_id IS NOT NULL AND serviceman_id <> 0
), handed AS (
  SELECT id AS store_id, updated_at AS handed_at, lag(serviceman_id) OVER (PARTITION BY id ORDER BY updated_at) AS old_rep,
         serviceman_id AS new_rep
  FROM versions QUALIFY old_rep <> new_rep
), orders_now AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT h.store_id, handed_at, old_rep, new_rep,
       count(o.id) FILTER (WHERE o.settlement_time < handed_at) AS orders_before,
       count(o.id) FILTER (WHERE o.settlement_time >= handed_at) AS orders_after,
       coalesce(sum(o.money) FILTER (WHERE o.settlement_time < handed_at), 0)::DECIMAL(18,2) AS gmv_before,
       coalesce(sum(o.money) FILTER (WHERE o.settlement_time >= handed_at), 0)::DECIMAL(18,2) AS gmv_after
FROM handed h LEFT JOIN orders_now o ON o.store_id = h.store_id AND o.settlement_time >= handed_at - INTERVAL 720 HOUR
     AND o.settlement_time < handed_at + INTERVAL 720 HOUR
WHERE handed_at <= TIMESTAMP '2026-07-01' - INTERVAL 720 HOUR
GROUP BY ALL

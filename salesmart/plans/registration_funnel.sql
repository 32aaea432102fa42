WITH o AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), c AS (
    SELECT * FROM stores QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), f AS (
    SELECT store_id, min(settlement_time) AS first_order FROM o WHERE settlement_time IS NOT NULL GROUP BY store_id
)
SELECT c.dc_id, CAST(date_trunc('month', c.created_at) AS DATE) AS month, count(*) AS registered,
       count(c.activated_at) AS activated, count(f.first_order) AS ordered,
       count(*) FILTER (f.first_order < c.created_at + INTERVAL 720 HOUR) AS ordered_30
FROM c LEFT JOIN f ON f.store_id = c.id GROUP BY 1, 2

WITH o AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), k AS (
    SELECT store_id, money, settlement_time AS s, TIMESTAMP '2026-07-01' - settlement_time AS age
    FROM o WHERE settlement_time < TIMESTAMP '2026-07-01'
)
SELECT store_id, CAST(min(s) AS DATE) AS first_order_date, CAST(max(s) AS DATE) AS last_order_date,
       count(*) FILTER (age <= INTERVAL 7 DAY) AS orders_within_7,
       count(*) FILTER (age <= INTERVAL 15 DAY) AS orders_within_15,
       count(*) FILTER (age <= INTERVAL 30 DAY) AS orders_within_30,
       count(*) FILTER (age <= INTERVAL 90 DAY) AS orders_within_90,
       count(*) AS orders_count,
       coalesce(sum(money) FILTER (age <= INTERVAL 7 DAY), 0) AS gmv_within_7,
       coalesce(sum(money) FILTER (age <= INTERVAL 15 DAY), 0) AS gmv_within_15,
       coalesce(sum(money) FILTER (age <= INTERVAL 30 DAY), 0) AS gmv_within_30,
       coalesce(sum(money) FILTER (age <= INTERVAL 90 DAY), 0) AS gmv_within_90,
       sum(money) AS gmv_sum
FROM k GROUP BY store_id

-- Order header versions breaking an intake rule, with the first rule broken.
WITH o AS (SELECT DISTINCT ON (id, updated_at) * FROM shop_orders),
r AS (
  SELECT id, updated_at,
    CASE WHEN store_id NOT IN (SELECT id FROM stores) OR store_id IS NULL THEN 'unknown_store'
         WHEN status IS NULL OR status NOT IN ('CREATED', 'CONFIRMED', 'DELIVERED', 'RECEIVED', 'DONE', 'CANCELED', 'EXPIRED')
              THEN 'bad_status'
         WHEN status IN ('DONE', 'RECEIVED') AND settlement_time IS NULL THEN 'settled_without_time'
         WHEN receive_time IS NOT NULL AND receive_time <> '0000-00-00 00:00:00'
              AND try_strptime(receive_time, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_receive_time'
         WHEN serviceman_id IS NULL OR serviceman_id = 0 THEN 'no_rep'
    END AS reason
  FROM o
)
SELECT * FROM r WHERE reason IS NOT NULL

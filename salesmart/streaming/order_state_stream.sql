-- Current state per order: the version with the greatest updated_at, receive time repaired.
SELECT id, store_id, status, settlement_time,
       CASE WHEN receive_time = '0000-00-00 00:00:00' THEN TIMESTAMP '1970-01-01 00:00:00'
            ELSE try_strptime(receive_time, '%Y-%m-%d %H:%M:%S') END AS receive_time, updated_at
FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, status DESC) = 1

-- Latest row per order with repaired receive time, version count and the status of its earliest version.
WITH v AS (SELECT id, count(DISTINCT updated_at) AS versions, arg_min(status, updated_at) AS first_status
           FROM shop_orders GROUP BY id),
cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT cur.id, store_id, serviceman_id, status, first_status, settlement_time,
       CASE WHEN receive_time = '0000-00-00 00:00:00' THEN TIMESTAMP '1970-01-01 00:00:00'
            ELSE try_strptime(receive_time, '%Y-%m-%d %H:%M:%S') END AS receive_time,
       updated_at, versions
FROM cur JOIN v USING (id)

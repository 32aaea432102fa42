-- Order headers (state at 2026-07-01, live statuses) of every changed creation day.
WITH d AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS rows FROM shop_orders WHERE updated_at BETWEEN TIMESTAMP '2026-06-30 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00' AND created_at BETWEEN TIMESTAMP '2026-05-17 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00' GROUP BY 1),
st AS (SELECT * FROM shop_orders WHERE updated_at <= TIMESTAMP '2026-07-01 00:00:00'
       QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT id, store_id, dc_id, site_id, serviceman_id, delivery_receipt_id, status, money, settlement_time, delivery_time, CASE WHEN receive_time = '0000-00-00 00:00:00' THEN TIMESTAMP '1970-01-01 00:00:00' ELSE try_strptime(receive_time, '%Y-%m-%d %H:%M:%S') END AS receive_time, note, created_at, updated_at, CAST(created_at AS DATE) AS created_date FROM st
WHERE CAST(created_at AS DATE) IN (SELECT day FROM d) AND status IN ('CONFIRMED', 'DELIVERED', 'DONE', 'RECEIVED')

-- Order fact of the orders with a return changed in [2026-06-01, 2026-07-01 00:00:00], settled by its end.
WITH o AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), l AS (
  SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), fin AS (
  SELECT *, sum(coalesce(ud_quantity, 0)) OVER (PARTITION BY order_id, product_id) AS returned
  FROM order_returns WHERE status = 'finished'
), rc AS (
  SELECT *, CASE WHEN json_valid(location_detail) THEN TRY_CAST(location_detail ->> '$.serviceman_lng' AS DECIMAL(9,6)) END AS lng,
            CASE WHEN json_valid(location_detail) THEN TRY_CAST(location_detail ->> '$.serviceman_lat' AS DECIMAL(9,6)) END AS lat
  FROM delivery_receipts
), fact_rows AS (
  SELECT DISTINCT
    concat_ws('-', coalesce(CAST(o.id AS VARCHAR), '1'), coalesce(CAST(o.delivery_receipt_id AS VARCHAR), '1'),
              coalesce(CAST(o.store_id AS VARCHAR), '1'), coalesce(CAST(l.product_id AS VARCHAR), '1'),
              coalesce(CAST(f.id AS VARCHAR), '1')) AS composite_id,
    CAST(o.settlement_time AS DATE) AS settlement_date, o.settlement_time,
    CAST(o.delivery_time AS DATE) AS delivery_date, o.delivery_time,
    CAST(CASE WHEN o.receive_time = '0000-00-00 00:00:00' THEN TIMESTAMP '1970-01-01'
              ELSE try_strptime(o.receive_time, '%Y-%m-%d %H:%M:%S') END AS DATE) AS receive_date,
    CASE WHEN o.receive_time = '0000-00-00 00:00:00' THEN TIMESTAMP '1970-01-01'
         ELSE try_strptime(o.receive_time, '%Y-%m-%d %H:%M:%S') END AS receive_time,
    CAST(l.sort_time AS DATE) AS sort_date, l.sort_time,
    CAST(f.settlement_time AS DATE) AS return_settlement_date, f.settlement_time AS return_settlement_time,
    o.id AS order_id, f.id AS order_return_id, o.dc_id, o.store_id, l.product_id, o.site_id,
    o.delivery_receipt_id AS delivery_id, o.status AS order_status, f.note AS return_reason, o.serviceman_id,
    rc.deliveryman_id, l.sorter AS sortman_id, rc.lng AS deliveryman_lng, rc.lat AS deliveryman_lat,
    CAST(rc.deliver_bonus AS DECIMAL(10,2)) AS delivery_bonus, rc.claim_time AS delivery_gettime,
    rc.delivery_start AS delivery_starttime, rc.delivery_end AS delivery_endtime, rc.outbound_time,
    CASE rc.distance WHEN 1 THEN '1km以内' WHEN 2 THEN '1-2km' WHEN 3 THEN '2-3km' WHEN 4 THEN '3-4km'
                     WHEN 5 THEN '4km以上' END AS delivery_distance,
    CAST(l.unit_price AS DECIMAL(10,4)) AS order_unit_price,
    CAST(coalesce(l.quantity, 0) * coalesce(l.un, 0) AS DECIMAL(10,2)) AS order_ud_quantity,
    CAST(coalesce(l.deposit, 0) AS DECIMAL(10,2)) AS order_deposit,
    CAST(l.real_unit_price AS DECIMAL(10,4)) AS unit_price, CAST(l.unit_cost AS DECIMAL(10,2)) AS unit_cost,
    CAST(coalesce(l.real_ud_quantity, 0) AS DECIMAL(10,2)) AS ud_quantity,
    CAST(coalesce(f.returned, 0) AS DECIMAL(10,2)) AS return_ud_quantity,
    CAST(CASE WHEN p.ud = '斤' THEN coalesce(l.real_ud_quantity, 0) / 2
              ELSE coalesce(l.real_ud_quantity, 0) * p.weight END AS DECIMAL(10,4)) AS weight,
    o.created_at AS orders_created_time, o.updated_at AS orders_updated_time
  FROM l JOIN o ON o.id = l.parent_id
  JOIN rc ON rc.id = o.delivery_receipt_id
  JOIN products p ON p.id = l.product_id
  LEFT JOIN fin f ON f.order_id = o.id AND f.product_id = l.product_id
  WHERE o.settlement_time <= TIMESTAMP '2026-07-01 00:00:00'
    AND o.id IN (SELECT order_id FROM order_returns
                 WHERE updated_at BETWEEN TIMESTAMP '2026-06-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00')
)

SELECT order_id, product_id, order_return_id, composite_id, settlement_time, return_settlement_time, return_reason,
       ud_quantity, return_ud_quantity
FROM fact_rows

-- Earlier dimension load upserted with the nightly batch on store_id; is_new above the target's greatest id.
WITH s AS (
  SELECT * FROM stores QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), o AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), vo AS (
  SELECT * FROM o WHERE serviceman_id IS NOT NULL AND serviceman_id <> 0
    AND (settlement_time IS NOT NULL OR status NOT IN ('CANCELED', 'EXPIRED'))
), fl AS (
  SELECT store_id, min((id, serviceman_id, created_at, dc_id)) AS f, max((id, serviceman_id, created_at, dc_id)) AS l
  FROM vo GROUP BY store_id
), target AS (
  SELECT
    CAST(coalesce(list_min(s.tags).type_id, 21) AS BIGINT) AS tag_id,
    CASE WHEN list_min(s.tags) IS NULL THEN '其他（零售/食堂/饮品）' ELSE list_min(s.tags).type_name END AS tag_name,
    s.id AS store_id, s.name AS store_name, s.registrant_id AS registratman_id,
    fl.f[2] AS first_serviceman_id, fl.l[2] AS last_serviceman_id, s.old_serviceman_id AS previous_serviceman_id,
    s.serviceman_id, s.created_at AS registrated_time, CAST(s.created_at AS DATE) AS registrated_date,
    fl.f[3] AS first_order_time, CAST(fl.f[3] AS DATE) AS first_order_date,
    fl.l[3] AS last_order_time, CAST(fl.l[3] AS DATE) AS last_order_date,
    s.transfer_deal_at AS transfer_time, CAST(s.transfer_deal_at AS DATE) AS transfer_date,
    coalesce(fl.f[4], s.dc_id) AS first_dc_id, coalesce(fl.l[4], s.dc_id) AS last_dc_id,
    CAST(s.lng AS DECIMAL(9,6)) AS store_lng, CAST(s.lat AS DECIMAL(9,6)) AS store_lat,
    s.status AS operating_status, CAST(b.lng AS DECIMAL(9,6)) AS dc_lng, CAST(b.lat AS DECIMAL(9,6)) AS dc_lat,
    CAST(s.deliver_bonus AS DECIMAL(10,2)) AS deliver_bonus, s.updated_at AS store_updated_time,
    CASE WHEN s.lat IS NULL OR s.lng IS NULL OR b.lat IS NULL OR b.lng IS NULL THEN NULL ELSE CAST(6371 * acos(greatest(-1, least(1,
      cos(radians(CAST(CAST(s.lat AS DECIMAL(9,6)) AS DOUBLE))) * cos(radians(CAST(CAST(b.lat AS DECIMAL(9,6)) AS DOUBLE)))
      * cos(radians(CAST(CAST(b.lng AS DECIMAL(9,6)) AS DOUBLE)) - radians(CAST(CAST(s.lng AS DECIMAL(9,6)) AS DOUBLE)))
      + sin(radians(CAST(CAST(s.lat AS DECIMAL(9,6)) AS DOUBLE))) * sin(radians(CAST(CAST(b.lat AS DECIMAL(9,6)) AS DOUBLE)))
    ))) AS DECIMAL(9,4)) END AS distance_km
  FROM s LEFT JOIN fl ON fl.store_id = s.id LEFT JOIN branches b ON b.id = s.dc_id
  WHERE s.updated_at BETWEEN TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-06-29 00:00:00'
), batch AS (
  SELECT
    CAST(coalesce(list_min(s.tags).type_id, 21) AS BIGINT) AS tag_id,
    CASE WHEN list_min(s.tags) IS NULL THEN '其他（零售/食堂/饮品）' ELSE list_min(s.tags).type_name END AS tag_name,
    s.id AS store_id, s.name AS store_name, s.registrant_id AS registratman_id,
    fl.f[2] AS first_serviceman_id, fl.l[2] AS last_serviceman_id, s.old_serviceman_id AS previous_serviceman_id,
    s.serviceman_id, s.created_at AS registrated_time, CAST(s.created_at AS DATE) AS registrated_date,
    fl.f[3] AS first_order_time, CAST(fl.f[3] AS DATE) AS first_order_date,
    fl.l[3] AS last_order_time, CAST(fl.l[3] AS DATE) AS last_order_date,
    s.transfer_deal_at AS transfer_time, CAST(s.transfer_deal_at AS DATE) AS transfer_date,
    coalesce(fl.f[4], s.dc_id) AS first_dc_id, coalesce(fl.l[4], s.dc_id) AS last_dc_id,
    CAST(s.lng AS DECIMAL(9,6)) AS store_lng, CAST(s.lat AS DECIMAL(9,6)) AS store_lat,
    s.status AS operating_status, CAST(b.lng AS DECIMAL(9,6)) AS dc_lng, CAST(b.lat AS DECIMAL(9,6)) AS dc_lat,
    CAST(s.deliver_bonus AS DECIMAL(10,2)) AS deliver_bonus, s.updated_at AS store_updated_time,
    CASE WHEN s.lat IS NULL OR s.lng IS NULL OR b.lat IS NULL OR b.lng IS NULL THEN NULL ELSE CAST(6371 * acos(greatest(-1, least(1,
      cos(radians(CAST(CAST(s.lat AS DECIMAL(9,6)) AS DOUBLE))) * cos(radians(CAST(CAST(b.lat AS DECIMAL(9,6)) AS DOUBLE)))
      * cos(radians(CAST(CAST(b.lng AS DECIMAL(9,6)) AS DOUBLE)) - radians(CAST(CAST(s.lng AS DECIMAL(9,6)) AS DOUBLE)))
      + sin(radians(CAST(CAST(s.lat AS DECIMAL(9,6)) AS DOUBLE))) * sin(radians(CAST(CAST(b.lat AS DECIMAL(9,6)) AS DOUBLE)))
    ))) AS DECIMAL(9,4)) END AS distance_km
  FROM s LEFT JOIN fl ON fl.store_id = s.id LEFT JOIN branches b ON b.id = s.dc_id
  WHERE s.updated_at BETWEEN TIMESTAMP '2026-06-29 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
), merged AS (
  SELECT * FROM batch UNION ALL SELECT * FROM target WHERE store_id NOT IN (SELECT store_id FROM batch)
)
SELECT store_id, serviceman_id, last_order_time, store_updated_time, distance_km,
       store_id > (SELECT coalesce(max(store_id), 0) FROM target) AS is_new
FROM merged

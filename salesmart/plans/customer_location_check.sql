WITH texts AS (
  SELECT store_id, CASE WHEN json_valid(location_detail) THEN location_detail END AS place FROM delivery_receipts
), read AS (
  SELECT store_id, TRY_CAST(place ->> '$.serviceman_lng' AS DECIMAL(9,6)) AS lng, TRY_CAST(place ->> '$.serviceman_lat' AS DECIMAL(9,6)) AS lat
  FROM texts
), stood AS (
  SELECT store_id, count(*) AS deliveries, (round(median((lng * 1000000)::DOUBLE)) / 1000000)::DECIMAL(9,6) AS lng,
         (round(median((lat * 1000000)::DOUBLE)) / 1000000)::DECIMAL(9,6) AS lat
  FROM read WHERE lng IS NOT NULL AND lat IS NOT NULL GROUP BY ALL
), customers AS (
  SELECT id, lng, lat FROM stores QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT store_id, deliveries, s.lng, s.lat, c.lng IS NULL OR c.lat IS NULL AS missing,
       CASE WHEN c.lng IS NOT NULL AND c.lat IS NOT NULL THEN round(6371 * acos(least(1, cos(radians(s.lat)) * cos(radians(c.lat)) * cos(radians(c.lng - s.lng))
                                  + sin(radians(s.lat)) * sin(radians(c.lat)))), 4) END AS offset_km
FROM stood s JOIN customers c ON c.id = store_id

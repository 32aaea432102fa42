-- Courier coordinates from receipt JSON; both NULL and valid false unless both members are numbers.
WITH p AS (
  SELECT id, json_valid(location_detail) AS ok,
         TRY_CAST(CASE WHEN json_valid(location_detail) THEN location_detail ->> '$.serviceman_lng' END AS DECIMAL(9,6)) AS lng,
         TRY_CAST(CASE WHEN json_valid(location_detail) THEN location_detail ->> '$.serviceman_lat' END AS DECIMAL(9,6)) AS lat
  FROM delivery_receipts
)
SELECT id, CASE WHEN ok AND lng IS NOT NULL AND lat IS NOT NULL THEN lng END AS lng,
       CASE WHEN ok AND lng IS NOT NULL AND lat IS NOT NULL THEN lat END AS lat,
       coalesce(ok AND lng IS NOT NULL AND lat IS NOT NULL, FALSE) AS valid
FROM p

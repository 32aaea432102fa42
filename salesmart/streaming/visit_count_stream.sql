-- Distinct visit ids per visitor and day of visit.
SELECT visitor, CAST(visit_time AS DATE) AS day, count(DISTINCT id) AS visits
FROM visit_items WHERE visit_time IS NOT NULL GROUP BY ALL

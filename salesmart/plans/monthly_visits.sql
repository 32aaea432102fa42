-- Visits per rep, customer and month: visit records (one per id) and OFFLINE follow-ups.
WITH v AS (
  SELECT visitor AS serviceman_id, target_id AS data_id, visit_time FROM (
    SELECT * FROM visit_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
  UNION ALL
  SELECT principal_id, obj_id, link_time FROM followups WHERE link_type = 'OFFLINE'
)
SELECT serviceman_id, data_id, date_trunc('month', visit_time)::DATE AS visit_month, count(*) AS visit_num
FROM v WHERE visit_time IS NOT NULL GROUP BY ALL

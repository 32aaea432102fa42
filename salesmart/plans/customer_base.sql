-- Active customers owned by an enabled rep, with org path, roles and tags.
WITH s AS (
  SELECT * FROM stores QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), base AS (
  SELECT b.sub_name AS subsidiary, b.regional_name AS region, b.name AS branch, e.id AS serviceman_id,
         e.name AS serviceman_name, array_to_string(list_sort(list_distinct(e.role_ids)), ',') AS roles,
         s.id AS store_id, s.name AS store_name, s.level,
         CASE WHEN len(list_filter(list_distinct([t.type_name FOR t IN s.tags]), lambda x: x IS NOT NULL)) > 0 THEN
           array_to_string(list_sort(list_filter(list_distinct([t.type_name FOR t IN s.tags]), lambda x: x IS NOT NULL)), ',') END AS tag_types,
         CASE WHEN len(list_filter(list_distinct([t.tag_name FOR t IN s.tags]), lambda x: x IS NOT NULL)) > 0 THEN
           array_to_string(list_sort(list_filter(list_distinct([t.tag_name FOR t IN s.tags]), lambda x: x IS NOT NULL)), ',') END AS tags
  FROM s JOIN employees e ON e.id = s.serviceman_id AND e.status = 'enabled' AND list_contains(e.role_ids, 3)
  LEFT JOIN branches b ON b.id = s.dc_id
  WHERE s.status = 'ACTIVATION' AND s.flow_type = 'ACTIVE' AND s.enable = 1 AND s.business_type <> 'CLOSE'
) SELECT * FROM base

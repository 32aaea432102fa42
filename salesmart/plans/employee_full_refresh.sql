-- Role bridge after a full refresh: one row per employee and distinct role id.
SELECT DISTINCT id AS employee_id, r AS role_id, dc_id, status FROM (SELECT id, unnest(role_ids) AS r, dc_id, status FROM employees)
WHERE r IS NOT NULL

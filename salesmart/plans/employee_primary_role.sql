-- Primary role (37, else 79, else the largest id) and the sorted distinct role list of each employee.
WITH roles AS (
  SELECT id, CASE WHEN list_contains(role_ids, 37) THEN 37 WHEN list_contains(role_ids, 79) THEN 79
                  ELSE list_max(role_ids) END AS primary_role,
         CASE WHEN len(list_distinct(role_ids)) > 0
              THEN array_to_string(list_sort(list_distinct(role_ids)), ',') END AS roles
  FROM employees
) SELECT * FROM roles

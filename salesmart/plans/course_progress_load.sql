-- Typed course progress of complete course queries.
WITH pg AS (
  SELECT *, json_valid(body) AS ok,
         CASE WHEN json_valid(body) THEN body::JSON END AS j
  FROM api_pages
), kept AS (
  SELECT * FROM pg QUALIFY row_number() OVER (PARTITION BY endpoint, query_key, scope, page_no ORDER BY page_id) = 1
), audit AS (
  SELECT a.endpoint, a.query_key, a.scope, a.expected, a.landed, a.rows - a.landed AS repeats, q.bad,
         coalesce(q.bad = 0 AND a.expected >= 1
                  AND len(list_filter(range(1, a.expected + 1), lambda x: NOT list_contains(q.pages, x))) = 0, FALSE)
           AS complete
  FROM (
    SELECT endpoint, query_key, scope, count(*) AS rows, count(DISTINCT page_no) AS landed,
           CAST(arg_min(CAST(j->>'$.pageCount' AS INTEGER), (page_no, page_id)) FILTER (WHERE ok) AS INTEGER) AS expected
    FROM pg GROUP BY ALL
  ) a JOIN (
    SELECT endpoint, query_key, scope,
           count(*) FILTER (WHERE NOT ok OR coalesce(j->>'$.status', '') <> 'Y') AS bad, list(page_no) AS pages
    FROM kept GROUP BY ALL
  ) q USING (endpoint, query_key, scope)
), el AS (
  SELECT k.query_key, k.scope, k.page_no, unnest(from_json(k.j->'$.results', '["JSON"]')) AS r
  FROM kept k JOIN audit a USING (endpoint, query_key, scope)
  WHERE k.endpoint = 'course_progress' AND a.complete
)
SELECT query_key, page_no, nullif(r->>'$.courseId', '') AS course_id, TRY_CAST(nullif(r->>'$.userid', '') AS BIGINT) AS userid,
  nullif(r->>'$.state', '') AS state, TRY_CAST(regexp_replace(nullif(r->>'$.percent', ''), '%$', '') AS INTEGER) AS percent,
  TRY_CAST(nullif(r->>'$.learningProgress', '') AS INTEGER) AS progress
FROM el

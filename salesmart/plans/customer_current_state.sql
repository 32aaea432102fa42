-- Latest row per customer, its number of distinct versions, and the name trimmed of all outer white space.
WITH v AS (SELECT id, count(DISTINCT updated_at) AS versions FROM stores GROUP BY id),
cur AS (SELECT * FROM stores QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT cur.id, name, regexp_replace(name, '^[\s　]+|[\s　]+$', '', 'g') AS name_clean, dc_id, serviceman_id, status,
       updated_at, versions
FROM cur JOIN v USING (id)

-- Row count, mean and total of each fleet column.
WITH f AS (
  SELECT greatest(coalesce(two_wheelers, 0) - 1, 0) AS x1, coalesce(flatbed_trikes, 0) AS x2,
         coalesce(standard_trikes, 0) AS x3, coalesce(vans, 0) AS x4, rolling_revenue AS y
  FROM branches
)
SELECT 'x1' AS "column", count(*) AS rows, avg(x1) AS mean, CAST(sum(x1) AS DOUBLE) AS total FROM f
UNION ALL SELECT 'x2', count(*), avg(x2), CAST(sum(x2) AS DOUBLE) FROM f
UNION ALL SELECT 'x3', count(*), avg(x3), CAST(sum(x3) AS DOUBLE) FROM f
UNION ALL SELECT 'x4', count(*), avg(x4), CAST(sum(x4) AS DOUBLE) FROM f
UNION ALL SELECT 'y', count(*), avg(y), CAST(sum(y) AS DOUBLE) FROM f

-- Fleet features and revenue as z-scores by population deviation; no spread gives 0.
WITH f AS (
  SELECT id, greatest(coalesce(two_wheelers, 0) - 1, 0) AS x1, coalesce(flatbed_trikes, 0) AS x2,
         coalesce(standard_trikes, 0) AS x3, coalesce(vans, 0) AS x4, rolling_revenue AS y
  FROM branches
), s AS (
  SELECT avg(x1) AS m1, stddev_pop(x1) AS s1, avg(x2) AS m2, stddev_pop(x2) AS s2, avg(x3) AS m3,
         stddev_pop(x3) AS s3, avg(x4) AS m4, stddev_pop(x4) AS s4, avg(y) AS my, stddev_pop(y) AS sy FROM f
)
SELECT id, CASE WHEN s1 > 0 THEN (x1 - m1) / s1 ELSE 0 END AS z1, CASE WHEN s2 > 0 THEN (x2 - m2) / s2 ELSE 0 END AS z2,
       CASE WHEN s3 > 0 THEN (x3 - m3) / s3 ELSE 0 END AS z3, CASE WHEN s4 > 0 THEN (x4 - m4) / s4 ELSE 0 END AS z4,
       CASE WHEN sy > 0 THEN (y - my) / sy ELSE 0 END AS zy
FROM f, s

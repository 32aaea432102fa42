-- Fleet regression input: vehicle counts per branch with one two-wheeler reserved, and rolling revenue.
SELECT id, sub_id, CAST(greatest(coalesce(two_wheelers, 0) - 1, 0) AS INTEGER) AS x1,
       CAST(coalesce(flatbed_trikes, 0) AS INTEGER) AS x2, CAST(coalesce(standard_trikes, 0) AS INTEGER) AS x3,
       CAST(coalesce(vans, 0) AS INTEGER) AS x4, rolling_revenue AS y
FROM branches

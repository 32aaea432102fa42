WITH o AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), a AS (
    SELECT DISTINCT store_id, CAST(date_trunc('month', settlement_time) AS DATE) AS m
    FROM o WHERE settlement_time IS NOT NULL
), c AS (
    SELECT store_id, min(m) AS cohort FROM a GROUP BY store_id
), months AS (
    SELECT CAST(unnest(generate_series((SELECT min(m) FROM a)::TIMESTAMP, (SELECT max(m) FROM a)::TIMESTAMP,
                                       INTERVAL 1 MONTH)) AS DATE) AS m
), sizes AS (
    SELECT cohort, count(*) AS customers FROM c GROUP BY cohort
), back AS (
    SELECT cohort, m, count(*) AS n FROM a JOIN c USING (store_id) GROUP BY cohort, m
)
SELECT s.cohort, CAST(date_diff('month', s.cohort, months.m) AS INTEGER) AS month_no, s.customers,
       coalesce(n, 0) AS retained, round(coalesce(n, 0) / s.customers + 1e-12, 4) AS rate
FROM sizes s JOIN months ON months.m >= s.cohort LEFT JOIN back b ON b.cohort = s.cohort AND b.m = months.m

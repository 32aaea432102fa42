-- Delivery receipts (state at 2026-07-01) of every changed creation day.
WITH d AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS rows FROM delivery_receipts WHERE updated_at BETWEEN TIMESTAMP '2026-06-30 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00' AND created_at BETWEEN TIMESTAMP '2026-05-17 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00' GROUP BY 1),
st AS (SELECT * FROM delivery_receipts WHERE updated_at <= TIMESTAMP '2026-07-01 00:00:00'
       QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT *, CAST(created_at AS DATE) AS created_date FROM st
WHERE CAST(created_at AS DATE) IN (SELECT day FROM d)

-- Customer replica after the nightly upsert: each customer's state at 2026-07-01.
SELECT * FROM stores WHERE updated_at <= TIMESTAMP '2026-07-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1

-- Compaction keeps every order line row unchanged, adding its creation day.
SELECT id, parent_id, product_id, created_at, updated_at, CAST(created_at AS DATE) AS created_date FROM order_lines

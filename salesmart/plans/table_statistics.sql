-- Per-column rows, NULLs, distinct values and rendered min and max of the replicated tables.
SELECT 'shop_orders', 'id', count(*), count(*) - count("id"), count(DISTINCT "id"), CAST(min("id") AS VARCHAR), CAST(max("id") AS VARCHAR) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'store_id', count(*), count(*) - count("store_id"), count(DISTINCT "store_id"), CAST(min("store_id") AS VARCHAR), CAST(max("store_id") AS VARCHAR) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'dc_id', count(*), count(*) - count("dc_id"), count(DISTINCT "dc_id"), CAST(min("dc_id") AS VARCHAR), CAST(max("dc_id") AS VARCHAR) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'site_id', count(*), count(*) - count("site_id"), count(DISTINCT "site_id"), CAST(min("site_id") AS VARCHAR), CAST(max("site_id") AS VARCHAR) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'serviceman_id', count(*), count(*) - count("serviceman_id"), count(DISTINCT "serviceman_id"), CAST(min("serviceman_id") AS VARCHAR), CAST(max("serviceman_id") AS VARCHAR) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'delivery_receipt_id', count(*), count(*) - count("delivery_receipt_id"), count(DISTINCT "delivery_receipt_id"), CAST(min("delivery_receipt_id") AS VARCHAR), CAST(max("delivery_receipt_id") AS VARCHAR) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'status', count(*), count(*) - count("status"), count(DISTINCT "status"), CAST(min("status") AS VARCHAR), CAST(max("status") AS VARCHAR) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'money', count(*), count(*) - count("money"), count(DISTINCT "money"), CAST(min("money") AS VARCHAR), CAST(max("money") AS VARCHAR) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'settlement_time', count(*), count(*) - count("settlement_time"), count(DISTINCT "settlement_time"), strftime(min("settlement_time"), '%Y-%m-%d %H:%M:%S'), strftime(max("settlement_time"), '%Y-%m-%d %H:%M:%S') FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'delivery_time', count(*), count(*) - count("delivery_time"), count(DISTINCT "delivery_time"), strftime(min("delivery_time"), '%Y-%m-%d %H:%M:%S'), strftime(max("delivery_time"), '%Y-%m-%d %H:%M:%S') FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'receive_time', count(*), count(*) - count("receive_time"), count(DISTINCT "receive_time"), CAST(min("receive_time") AS VARCHAR), CAST(max("receive_time") AS VARCHAR) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'note', count(*), count(*) - count("note"), count(DISTINCT "note"), CAST(min("note") AS VARCHAR), CAST(max("note") AS VARCHAR) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'created_at', count(*), count(*) - count("created_at"), count(DISTINCT "created_at"), strftime(min("created_at"), '%Y-%m-%d %H:%M:%S'), strftime(max("created_at"), '%Y-%m-%d %H:%M:%S') FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'updated_at', count(*), count(*) - count("updated_at"), count(DISTINCT "updated_at"), strftime(min("updated_at"), '%Y-%m-%d %H:%M:%S'), strftime(max("updated_at"), '%Y-%m-%d %H:%M:%S') FROM shop_orders
UNION ALL
SELECT 'order_lines', 'id', count(*), count(*) - count("id"), count(DISTINCT "id"), CAST(min("id") AS VARCHAR), CAST(max("id") AS VARCHAR) FROM order_lines
UNION ALL
SELECT 'order_lines', 'parent_id', count(*), count(*) - count("parent_id"), count(DISTINCT "parent_id"), CAST(min("parent_id") AS VARCHAR), CAST(max("parent_id") AS VARCHAR) FROM order_lines
UNION ALL
SELECT 'order_lines', 'product_id', count(*), count(*) - count("product_id"), count(DISTINCT "product_id"), CAST(min("product_id") AS VARCHAR), CAST(max("product_id") AS VARCHAR) FROM order_lines
UNION ALL
SELECT 'order_lines', 'un', count(*), count(*) - count("un"), count(DISTINCT "un"), CAST(min("un") AS VARCHAR), CAST(max("un") AS VARCHAR) FROM order_lines
UNION ALL
SELECT 'order_lines', 'quantity', count(*), count(*) - count("quantity"), count(DISTINCT "quantity"), CAST(min("quantity") AS VARCHAR), CAST(max("quantity") AS VARCHAR) FROM order_lines
UNION ALL
SELECT 'order_lines', 'real_ud_quantity', count(*), count(*) - count("real_ud_quantity"), count(DISTINCT "real_ud_quantity"), CAST(min("real_ud_quantity") AS VARCHAR), CAST(max("real_ud_quantity") AS VARCHAR) FROM order_lines
UNION ALL
SELECT 'order_lines', 'unit_price', count(*), count(*) - count("unit_price"), count(DISTINCT "unit_price"), CAST(min("unit_price") AS VARCHAR), CAST(max("unit_price") AS VARCHAR) FROM order_lines
UNION ALL
SELECT 'order_lines', 'real_unit_price', count(*), count(*) - count("real_unit_price"), count(DISTINCT "real_unit_price"), CAST(min("real_unit_price") AS VARCHAR), CAST(max("real_unit_price") AS VARCHAR) FROM order_lines
UNION ALL
SELECT 'order_lines', 'unit_cost', count(*), count(*) - count("unit_cost"), count(DISTINCT "unit_cost"), CAST(min("unit_cost") AS VARCHAR), CAST(max("unit_cost") AS VARCHAR) FROM order_lines
UNION ALL
SELECT 'order_lines', 'deposit', count(*), count(*) - count("deposit"), count(DISTINCT "deposit"), CAST(min("deposit") AS VARCHAR), CAST(max("deposit") AS VARCHAR) FROM order_lines
UNION ALL
SELECT 'order_lines', 'sorter', count(*), count(*) - count("sorter"), count(DISTINCT "sorter"), CAST(min("sorter") AS VARCHAR), CAST(max("sorter") AS VARCHAR) FROM order_lines
UNION ALL
SELECT 'order_lines', 'sort_time', count(*), count(*) - count("sort_time"), count(DISTINCT "sort_time"), strftime(min("sort_time"), '%Y-%m-%d %H:%M:%S'), strftime(max("sort_time"), '%Y-%m-%d %H:%M:%S') FROM order_lines
UNION ALL
SELECT 'order_lines', 'created_at', count(*), count(*) - count("created_at"), count(DISTINCT "created_at"), strftime(min("created_at"), '%Y-%m-%d %H:%M:%S'), strftime(max("created_at"), '%Y-%m-%d %H:%M:%S') FROM order_lines
UNION ALL
SELECT 'order_lines', 'updated_at', count(*), count(*) - count("updated_at"), count(DISTINCT "updated_at"), strftime(min("updated_at"), '%Y-%m-%d %H:%M:%S'), strftime(max("updated_at"), '%Y-%m-%d %H:%M:%S') FROM order_lines
UNION ALL
SELECT 'stores', 'id', count(*), count(*) - count("id"), count(DISTINCT "id"), CAST(min("id") AS VARCHAR), CAST(max("id") AS VARCHAR) FROM stores
UNION ALL
SELECT 'stores', 'name', count(*), count(*) - count("name"), count(DISTINCT "name"), CAST(min("name") AS VARCHAR), CAST(max("name") AS VARCHAR) FROM stores
UNION ALL
SELECT 'stores', 'dc_id', count(*), count(*) - count("dc_id"), count(DISTINCT "dc_id"), CAST(min("dc_id") AS VARCHAR), CAST(max("dc_id") AS VARCHAR) FROM stores
UNION ALL
SELECT 'stores', 'serviceman_id', count(*), count(*) - count("serviceman_id"), count(DISTINCT "serviceman_id"), CAST(min("serviceman_id") AS VARCHAR), CAST(max("serviceman_id") AS VARCHAR) FROM stores
UNION ALL
SELECT 'stores', 'old_serviceman_id', count(*), count(*) - count("old_serviceman_id"), count(DISTINCT "old_serviceman_id"), CAST(min("old_serviceman_id") AS VARCHAR), CAST(max("old_serviceman_id") AS VARCHAR) FROM stores
UNION ALL
SELECT 'stores', 'registrant_id', count(*), count(*) - count("registrant_id"), count(DISTINCT "registrant_id"), CAST(min("registrant_id") AS VARCHAR), CAST(max("registrant_id") AS VARCHAR) FROM stores
UNION ALL
SELECT 'stores', 'level', count(*), count(*) - count("level"), count(DISTINCT "level"), CAST(min("level") AS VARCHAR), CAST(max("level") AS VARCHAR) FROM stores
UNION ALL
SELECT 'stores', 'enable', count(*), count(*) - count("enable"), count(DISTINCT "enable"), CAST(min("enable") AS VARCHAR), CAST(max("enable") AS VARCHAR) FROM stores
UNION ALL
SELECT 'stores', 'status', count(*), count(*) - count("status"), count(DISTINCT "status"), CAST(min("status") AS VARCHAR), CAST(max("status") AS VARCHAR) FROM stores
UNION ALL
SELECT 'stores', 'flow_type', count(*), count(*) - count("flow_type"), count(DISTINCT "flow_type"), CAST(min("flow_type") AS VARCHAR), CAST(max("flow_type") AS VARCHAR) FROM stores
UNION ALL
SELECT 'stores', 'business_type', count(*), count(*) - count("business_type"), count(DISTINCT "business_type"), CAST(min("business_type") AS VARCHAR), CAST(max("business_type") AS VARCHAR) FROM stores
UNION ALL
SELECT 'stores', 'lng', count(*), count(*) - count("lng"), count(DISTINCT "lng"), CAST(min("lng") AS VARCHAR), CAST(max("lng") AS VARCHAR) FROM stores
UNION ALL
SELECT 'stores', 'lat', count(*), count(*) - count("lat"), count(DISTINCT "lat"), CAST(min("lat") AS VARCHAR), CAST(max("lat") AS VARCHAR) FROM stores
UNION ALL
SELECT 'stores', 'deliver_bonus', count(*), count(*) - count("deliver_bonus"), count(DISTINCT "deliver_bonus"), CAST(min("deliver_bonus") AS VARCHAR), CAST(max("deliver_bonus") AS VARCHAR) FROM stores
UNION ALL
SELECT 'stores' AS "table", 'tags' AS "column", count(*) AS rows, count(*) - count("tags") AS nulls, NULL::BIGINT AS "distinct", NULL::VARCHAR AS min, NULL::VARCHAR AS max FROM stores
UNION ALL
SELECT 'stores', 'activated_at', count(*), count(*) - count("activated_at"), count(DISTINCT "activated_at"), strftime(min("activated_at"), '%Y-%m-%d %H:%M:%S'), strftime(max("activated_at"), '%Y-%m-%d %H:%M:%S') FROM stores
UNION ALL
SELECT 'stores', 'lock_time', count(*), count(*) - count("lock_time"), count(DISTINCT "lock_time"), strftime(min("lock_time"), '%Y-%m-%d %H:%M:%S'), strftime(max("lock_time"), '%Y-%m-%d %H:%M:%S') FROM stores
UNION ALL
SELECT 'stores', 'transfer_deal_at', count(*), count(*) - count("transfer_deal_at"), count(DISTINCT "transfer_deal_at"), strftime(min("transfer_deal_at"), '%Y-%m-%d %H:%M:%S'), strftime(max("transfer_deal_at"), '%Y-%m-%d %H:%M:%S') FROM stores
UNION ALL
SELECT 'stores', 'created_at', count(*), count(*) - count("created_at"), count(DISTINCT "created_at"), strftime(min("created_at"), '%Y-%m-%d %H:%M:%S'), strftime(max("created_at"), '%Y-%m-%d %H:%M:%S') FROM stores
UNION ALL
SELECT 'stores', 'updated_at', count(*), count(*) - count("updated_at"), count(DISTINCT "updated_at"), strftime(min("updated_at"), '%Y-%m-%d %H:%M:%S'), strftime(max("updated_at"), '%Y-%m-%d %H:%M:%S') FROM stores

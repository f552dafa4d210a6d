SELECT 'raw_customers' AS table_name, 'customer_id' AS key_columns, (SELECT count(*) FROM raw_customers)::BIGINT AS row_count,
       ((SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)))::BIGINT AS duplicate_rows,
       ((SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM raw_customers)))::BIGINT AS duplicate_keys
UNION ALL
SELECT 'raw_products', 'product_id', (SELECT count(*) FROM raw_products),
       (SELECT count(*) FROM raw_products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products)),
       (SELECT count(*) FROM raw_products) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM raw_products))
UNION ALL
SELECT 'raw_orders', 'order_id', (SELECT count(*) FROM raw_orders),
       (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)),
       (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM raw_orders))
UNION ALL
SELECT 'raw_order_items', 'order_id,order_item_id', (SELECT count(*) FROM raw_order_items),
       (SELECT count(*) FROM raw_order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items)),
       (SELECT count(*) FROM raw_order_items) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM raw_order_items))

SELECT 'customers' AS entity, (SELECT count(*) FROM raw_customers)::BIGINT AS raw_rows, (SELECT count(*) FROM clean_customers_pos)::BIGINT AS cleaned_rows,
       (SELECT count(*) FROM dim_customers)::BIGINT AS loaded_rows, (SELECT count(*) FROM stg_customers)::BIGINT AS staged_rows
UNION ALL
SELECT 'products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM clean_products_pos), (SELECT count(*) FROM dim_products), (SELECT count(*) FROM stg_products)
UNION ALL
SELECT 'order_items', (SELECT count(*) FROM raw_order_items), (SELECT count(*) FROM clean_items_pos), (SELECT count(*) FROM fact_orders), (SELECT count(*) FROM stg_orders)
UNION ALL
SELECT 'orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM clean_orders_pos), (SELECT count(DISTINCT order_id) FROM fact_orders), (SELECT count(DISTINCT order_id) FROM stg_orders)

SELECT 'raw_order_items' AS child_table, 'order_id' AS child_column, 'raw_orders' AS parent_table,
       count(*)::BIGINT AS orphan_rows, count(DISTINCT order_id)::BIGINT AS orphan_keys
FROM raw_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'raw_order_items', 'product_id', 'raw_products', count(*), count(DISTINCT product_id)
FROM raw_order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'raw_orders', 'customer_id', 'raw_customers', count(*), count(DISTINCT customer_id)
FROM raw_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)

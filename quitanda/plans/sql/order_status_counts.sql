SELECT order_status, count(*)::BIGINT AS order_count FROM raw_orders WHERE order_status IS NOT NULL GROUP BY order_status

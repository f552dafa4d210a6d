, cc AS (
SELECT 'dim_customers' AS table_name, 'pk_not_null' AS constraint_name, (SELECT count(*) FROM dim_customers WHERE customer_key IS NULL) AS v
UNION ALL
SELECT 'dim_customers' AS table_name, 'nk_not_null' AS constraint_name, (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL) AS v
UNION ALL
SELECT 'dim_customers' AS table_name, 'length_customer_id' AS constraint_name, (SELECT count(*) FROM dim_customers WHERE length(customer_id) > 100) AS v
UNION ALL
SELECT 'dim_customers' AS table_name, 'length_customer_city' AS constraint_name, (SELECT count(*) FROM dim_customers WHERE length(customer_city) > 100) AS v
UNION ALL
SELECT 'dim_customers' AS table_name, 'length_customer_state' AS constraint_name, (SELECT count(*) FROM dim_customers WHERE length(customer_state) > 50) AS v
UNION ALL
SELECT 'dim_customers' AS table_name, 'pk_unique' AS constraint_name, (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key) WHERE n > 1) AS v
UNION ALL
SELECT 'dim_customers' AS table_name, 'nk_unique' AS constraint_name, (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id) WHERE n > 1) AS v
UNION ALL
SELECT 'dim_products' AS table_name, 'pk_not_null' AS constraint_name, (SELECT count(*) FROM dim_products WHERE product_key IS NULL) AS v
UNION ALL
SELECT 'dim_products' AS table_name, 'nk_not_null' AS constraint_name, (SELECT count(*) FROM dim_products WHERE product_id IS NULL) AS v
UNION ALL
SELECT 'dim_products' AS table_name, 'length_product_id' AS constraint_name, (SELECT count(*) FROM dim_products WHERE length(product_id) > 100) AS v
UNION ALL
SELECT 'dim_products' AS table_name, 'length_product_category_name' AS constraint_name, (SELECT count(*) FROM dim_products WHERE length(product_category_name) > 100) AS v
UNION ALL
SELECT 'dim_products' AS table_name, 'pk_unique' AS constraint_name, (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_products WHERE product_key IS NOT NULL GROUP BY product_key) WHERE n > 1) AS v
UNION ALL
SELECT 'dim_products' AS table_name, 'nk_unique' AS constraint_name, (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id) WHERE n > 1) AS v
UNION ALL
SELECT 'dim_date' AS table_name, 'pk_not_null' AS constraint_name, (SELECT count(*) FROM dim_date WHERE date_key IS NULL) AS v
UNION ALL
SELECT 'dim_date' AS table_name, 'nk_not_null' AS constraint_name, (SELECT count(*) FROM dim_date WHERE date IS NULL) AS v
UNION ALL
SELECT 'dim_date' AS table_name, 'length_month_name' AS constraint_name, (SELECT count(*) FROM dim_date WHERE length(month_name) > 20) AS v
UNION ALL
SELECT 'dim_date' AS table_name, 'length_day_name' AS constraint_name, (SELECT count(*) FROM dim_date WHERE length(day_name) > 20) AS v
UNION ALL
SELECT 'dim_date' AS table_name, 'pk_unique' AS constraint_name, (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key) WHERE n > 1) AS v
UNION ALL
SELECT 'dim_date' AS table_name, 'nk_unique' AS constraint_name, (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_date WHERE date IS NOT NULL GROUP BY date) WHERE n > 1) AS v
UNION ALL
SELECT 'fact_orders' AS table_name, 'pk_not_null' AS constraint_name, (SELECT count(*) FROM fact_orders WHERE order_key IS NULL) AS v
UNION ALL
SELECT 'fact_orders' AS table_name, 'order_id_not_null' AS constraint_name, (SELECT count(*) FROM fact_orders WHERE order_id IS NULL) AS v
UNION ALL
SELECT 'fact_orders' AS table_name, 'length_order_id' AS constraint_name, (SELECT count(*) FROM fact_orders WHERE length(order_id) > 100) AS v
UNION ALL
SELECT 'fact_orders' AS table_name, 'length_order_status' AS constraint_name, (SELECT count(*) FROM fact_orders WHERE length(order_status) > 50) AS v
UNION ALL
SELECT 'fact_orders' AS table_name, 'length_seller_id' AS constraint_name, (SELECT count(*) FROM fact_orders WHERE length(seller_id) > 100) AS v
UNION ALL
SELECT 'fact_orders' AS table_name, 'pk_unique' AS constraint_name, (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM fact_orders WHERE order_key IS NOT NULL GROUP BY order_key) WHERE n > 1) AS v
UNION ALL
SELECT 'fact_orders' AS table_name, 'fk_customer' AS constraint_name, (SELECT count(*) FROM fact_orders WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)) AS v
UNION ALL
SELECT 'fact_orders' AS table_name, 'fk_product' AS constraint_name, (SELECT count(*) FROM fact_orders WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL)) AS v
UNION ALL
SELECT 'fact_orders' AS table_name, 'fk_date' AS constraint_name, (SELECT count(*) FROM fact_orders WHERE order_date_key IS NOT NULL AND order_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS v
UNION ALL
SELECT 'fact_orders' AS table_name, 'range_price' AS constraint_name, (SELECT count(*) FROM resolved_lines WHERE NOT (missing_customer OR missing_product OR missing_date) AND abs(price) >= 100000000) AS v
UNION ALL
SELECT 'fact_orders' AS table_name, 'range_freight_value' AS constraint_name, (SELECT count(*) FROM resolved_lines WHERE NOT (missing_customer OR missing_product OR missing_date) AND abs(freight_value) >= 100000000) AS v
)
SELECT table_name, constraint_name, v::BIGINT AS violations, v = 0 AS passed FROM cc

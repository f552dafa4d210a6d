, prof AS (
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, 1 AS ordinal, 'string' AS data_type, count(*) AS n, count(*) FILTER (WHERE (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) AS m, count(DISTINCT CASE WHEN NOT (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN customer_id END) AS d FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 2 AS ordinal, 'int' AS data_type, count(*) AS n, count(*) FILTER (WHERE (customer_zip_code_prefix IS NULL)) AS m, count(DISTINCT CASE WHEN NOT (customer_zip_code_prefix IS NULL) THEN customer_zip_code_prefix END) AS d FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_city' AS column_name, 3 AS ordinal, 'string' AS data_type, count(*) AS n, count(*) FILTER (WHERE (customer_city IS NULL OR customer_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) AS m, count(DISTINCT CASE WHEN NOT (customer_city IS NULL OR customer_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN customer_city END) AS d FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_state' AS column_name, 4 AS ordinal, 'string' AS data_type, count(*) AS n, count(*) FILTER (WHERE (customer_state IS NULL OR customer_state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) AS m, count(DISTINCT CASE WHEN NOT (customer_state IS NULL OR customer_state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN customer_state END) AS d FROM raw_customers
UNION ALL
SELECT 'raw_products' AS table_name, 'product_id' AS column_name, 1 AS ordinal, 'string' AS data_type, count(*) AS n, count(*) FILTER (WHERE (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) AS m, count(DISTINCT CASE WHEN NOT (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN product_id END) AS d FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_category_name' AS column_name, 2 AS ordinal, 'string' AS data_type, count(*) AS n, count(*) FILTER (WHERE (product_category_name IS NULL OR product_category_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) AS m, count(DISTINCT CASE WHEN NOT (product_category_name IS NULL OR product_category_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN product_category_name END) AS d FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_name_lenght' AS column_name, 3 AS ordinal, 'double' AS data_type, count(*) AS n, count(*) FILTER (WHERE (product_name_lenght IS NULL OR isnan(product_name_lenght))) AS m, count(DISTINCT CASE WHEN NOT (product_name_lenght IS NULL OR isnan(product_name_lenght)) THEN product_name_lenght END) AS d FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_description_lenght' AS column_name, 4 AS ordinal, 'double' AS data_type, count(*) AS n, count(*) FILTER (WHERE (product_description_lenght IS NULL OR isnan(product_description_lenght))) AS m, count(DISTINCT CASE WHEN NOT (product_description_lenght IS NULL OR isnan(product_description_lenght)) THEN product_description_lenght END) AS d FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_photos_qty' AS column_name, 5 AS ordinal, 'double' AS data_type, count(*) AS n, count(*) FILTER (WHERE (product_photos_qty IS NULL OR isnan(product_photos_qty))) AS m, count(DISTINCT CASE WHEN NOT (product_photos_qty IS NULL OR isnan(product_photos_qty)) THEN product_photos_qty END) AS d FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_weight_g' AS column_name, 6 AS ordinal, 'double' AS data_type, count(*) AS n, count(*) FILTER (WHERE (product_weight_g IS NULL OR isnan(product_weight_g))) AS m, count(DISTINCT CASE WHEN NOT (product_weight_g IS NULL OR isnan(product_weight_g)) THEN product_weight_g END) AS d FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_length_cm' AS column_name, 7 AS ordinal, 'double' AS data_type, count(*) AS n, count(*) FILTER (WHERE (product_length_cm IS NULL OR isnan(product_length_cm))) AS m, count(DISTINCT CASE WHEN NOT (product_length_cm IS NULL OR isnan(product_length_cm)) THEN product_length_cm END) AS d FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_height_cm' AS column_name, 8 AS ordinal, 'double' AS data_type, count(*) AS n, count(*) FILTER (WHERE (product_height_cm IS NULL OR isnan(product_height_cm))) AS m, count(DISTINCT CASE WHEN NOT (product_height_cm IS NULL OR isnan(product_height_cm)) THEN product_height_cm END) AS d FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_width_cm' AS column_name, 9 AS ordinal, 'double' AS data_type, count(*) AS n, count(*) FILTER (WHERE (product_width_cm IS NULL OR isnan(product_width_cm))) AS m, count(DISTINCT CASE WHEN NOT (product_width_cm IS NULL OR isnan(product_width_cm)) THEN product_width_cm END) AS d FROM raw_products
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, 1 AS ordinal, 'string' AS data_type, count(*) AS n, count(*) FILTER (WHERE (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) AS m, count(DISTINCT CASE WHEN NOT (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN order_id END) AS d FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, 2 AS ordinal, 'string' AS data_type, count(*) AS n, count(*) FILTER (WHERE (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) AS m, count(DISTINCT CASE WHEN NOT (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN customer_id END) AS d FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_status' AS column_name, 3 AS ordinal, 'string' AS data_type, count(*) AS n, count(*) FILTER (WHERE (order_status IS NULL OR order_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) AS m, count(DISTINCT CASE WHEN NOT (order_status IS NULL OR order_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN order_status END) AS d FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_purchase_timestamp' AS column_name, 4 AS ordinal, 'string' AS data_type, count(*) AS n, count(*) FILTER (WHERE (order_purchase_timestamp IS NULL OR order_purchase_timestamp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) AS m, count(DISTINCT CASE WHEN NOT (order_purchase_timestamp IS NULL OR order_purchase_timestamp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN order_purchase_timestamp END) AS d FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_approved_at' AS column_name, 5 AS ordinal, 'string' AS data_type, count(*) AS n, count(*) FILTER (WHERE (order_approved_at IS NULL OR order_approved_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) AS m, count(DISTINCT CASE WHEN NOT (order_approved_at IS NULL OR order_approved_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN order_approved_at END) AS d FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, 6 AS ordinal, 'string' AS data_type, count(*) AS n, count(*) FILTER (WHERE (order_delivered_carrier_date IS NULL OR order_delivered_carrier_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) AS m, count(DISTINCT CASE WHEN NOT (order_delivered_carrier_date IS NULL OR order_delivered_carrier_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN order_delivered_carrier_date END) AS d FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_delivered_customer_date' AS column_name, 7 AS ordinal, 'string' AS data_type, count(*) AS n, count(*) FILTER (WHERE (order_delivered_customer_date IS NULL OR order_delivered_customer_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) AS m, count(DISTINCT CASE WHEN NOT (order_delivered_customer_date IS NULL OR order_delivered_customer_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN order_delivered_customer_date END) AS d FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, 8 AS ordinal, 'string' AS data_type, count(*) AS n, count(*) FILTER (WHERE (order_estimated_delivery_date IS NULL OR order_estimated_delivery_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) AS m, count(DISTINCT CASE WHEN NOT (order_estimated_delivery_date IS NULL OR order_estimated_delivery_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN order_estimated_delivery_date END) AS d FROM raw_orders
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_id' AS column_name, 1 AS ordinal, 'string' AS data_type, count(*) AS n, count(*) FILTER (WHERE (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) AS m, count(DISTINCT CASE WHEN NOT (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN order_id END) AS d FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_item_id' AS column_name, 2 AS ordinal, 'int' AS data_type, count(*) AS n, count(*) FILTER (WHERE (order_item_id IS NULL)) AS m, count(DISTINCT CASE WHEN NOT (order_item_id IS NULL) THEN order_item_id END) AS d FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'product_id' AS column_name, 3 AS ordinal, 'string' AS data_type, count(*) AS n, count(*) FILTER (WHERE (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) AS m, count(DISTINCT CASE WHEN NOT (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN product_id END) AS d FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'seller_id' AS column_name, 4 AS ordinal, 'string' AS data_type, count(*) AS n, count(*) FILTER (WHERE (seller_id IS NULL OR seller_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) AS m, count(DISTINCT CASE WHEN NOT (seller_id IS NULL OR seller_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN seller_id END) AS d FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'shipping_limit_date' AS column_name, 5 AS ordinal, 'string' AS data_type, count(*) AS n, count(*) FILTER (WHERE (shipping_limit_date IS NULL OR shipping_limit_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) AS m, count(DISTINCT CASE WHEN NOT (shipping_limit_date IS NULL OR shipping_limit_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN shipping_limit_date END) AS d FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'price' AS column_name, 6 AS ordinal, 'double' AS data_type, count(*) AS n, count(*) FILTER (WHERE (price IS NULL OR isnan(price))) AS m, count(DISTINCT CASE WHEN NOT (price IS NULL OR isnan(price)) THEN price END) AS d FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'freight_value' AS column_name, 7 AS ordinal, 'double' AS data_type, count(*) AS n, count(*) FILTER (WHERE (freight_value IS NULL OR isnan(freight_value))) AS m, count(DISTINCT CASE WHEN NOT (freight_value IS NULL OR isnan(freight_value)) THEN freight_value END) AS d FROM raw_order_items
)
SELECT table_name, column_name, ordinal::INTEGER AS ordinal, data_type, n::BIGINT AS row_count, m::BIGINT AS missing_count,
       CASE WHEN (n) > 0 THEN ((sign((m)) * ((2 * abs(((m))::HUGEINT * 10000) + (n)) // (2 * (n)))) / 100)::DECIMAL(10,2) END::DOUBLE AS missing_pct, d::BIGINT AS distinct_count
FROM prof

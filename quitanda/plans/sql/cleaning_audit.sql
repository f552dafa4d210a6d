, od_first AS (SELECT * FROM od_parsed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pos) = 1),
cu_first AS (SELECT * FROM cu_f QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pos) = 1),
li_distinct AS (SELECT min(pos) AS pos, order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM li_f GROUP BY ALL),
audit AS (
SELECT 'orders' AS table_name, 1 AS step_no, 'missing' AS step, (SELECT count(*) FROM raw_orders) AS rows_in, (SELECT count(*) FROM od_f) AS rows_out, (SELECT count(*) FILTER (WHERE (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_status IS NULL OR order_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_purchase_timestamp IS NULL OR order_purchase_timestamp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_approved_at IS NULL OR order_approved_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_delivered_carrier_date IS NULL OR order_delivered_carrier_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_delivered_customer_date IS NULL OR order_delivered_customer_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_estimated_delivery_date IS NULL OR order_estimated_delivery_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) FROM raw_orders) AS missing_in, (SELECT count(*) FILTER (WHERE (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_status IS NULL OR order_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_purchase_timestamp IS NULL OR order_purchase_timestamp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_approved_at IS NULL OR order_approved_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_delivered_carrier_date IS NULL OR order_delivered_carrier_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_delivered_customer_date IS NULL OR order_delivered_customer_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_estimated_delivery_date IS NULL OR order_estimated_delivery_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) FROM od_f) AS missing_out
UNION ALL
SELECT 'orders' AS table_name, 2 AS step_no, 'parse' AS step, (SELECT count(*) FROM od_f) AS rows_in, (SELECT count(*) FROM od_parsed) AS rows_out, (SELECT count(*) FILTER (WHERE (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_status IS NULL OR order_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_purchase_timestamp IS NULL OR order_purchase_timestamp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_approved_at IS NULL OR order_approved_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_delivered_carrier_date IS NULL OR order_delivered_carrier_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_delivered_customer_date IS NULL OR order_delivered_customer_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_estimated_delivery_date IS NULL OR order_estimated_delivery_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) FROM od_f) AS missing_in, (SELECT count(*) FILTER (WHERE (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_status IS NULL OR order_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_purchase_timestamp IS NULL)) + count(*) FILTER (WHERE (order_approved_at IS NULL)) + count(*) FILTER (WHERE (order_delivered_carrier_date IS NULL)) + count(*) FILTER (WHERE (order_delivered_customer_date IS NULL)) + count(*) FILTER (WHERE (order_estimated_delivery_date IS NULL)) FROM od_parsed) AS missing_out
UNION ALL
SELECT 'orders' AS table_name, 3 AS step_no, 'dedup' AS step, (SELECT count(*) FROM od_parsed) AS rows_in, (SELECT count(*) FROM od_first) AS rows_out, (SELECT count(*) FILTER (WHERE (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_status IS NULL OR order_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_purchase_timestamp IS NULL)) + count(*) FILTER (WHERE (order_approved_at IS NULL)) + count(*) FILTER (WHERE (order_delivered_carrier_date IS NULL)) + count(*) FILTER (WHERE (order_delivered_customer_date IS NULL)) + count(*) FILTER (WHERE (order_estimated_delivery_date IS NULL)) FROM od_parsed) AS missing_in, (SELECT count(*) FILTER (WHERE (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_status IS NULL OR order_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_purchase_timestamp IS NULL)) + count(*) FILTER (WHERE (order_approved_at IS NULL)) + count(*) FILTER (WHERE (order_delivered_carrier_date IS NULL)) + count(*) FILTER (WHERE (order_delivered_customer_date IS NULL)) + count(*) FILTER (WHERE (order_estimated_delivery_date IS NULL)) FROM od_first) AS missing_out
UNION ALL
SELECT 'orders' AS table_name, 4 AS step_no, 'text' AS step, (SELECT count(*) FROM od_first) AS rows_in, (SELECT count(*) FROM clean_orders_pos) AS rows_out, (SELECT count(*) FILTER (WHERE (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_status IS NULL OR order_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_purchase_timestamp IS NULL)) + count(*) FILTER (WHERE (order_approved_at IS NULL)) + count(*) FILTER (WHERE (order_delivered_carrier_date IS NULL)) + count(*) FILTER (WHERE (order_delivered_customer_date IS NULL)) + count(*) FILTER (WHERE (order_estimated_delivery_date IS NULL)) FROM od_first) AS missing_in, (SELECT count(*) FILTER (WHERE (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_status IS NULL OR order_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_purchase_timestamp IS NULL)) + count(*) FILTER (WHERE (order_approved_at IS NULL)) + count(*) FILTER (WHERE (order_delivered_carrier_date IS NULL)) + count(*) FILTER (WHERE (order_delivered_customer_date IS NULL)) + count(*) FILTER (WHERE (order_estimated_delivery_date IS NULL)) FROM clean_orders_pos) AS missing_out
UNION ALL
SELECT 'customers' AS table_name, 1 AS step_no, 'missing' AS step, (SELECT count(*) FROM raw_customers) AS rows_in, (SELECT count(*) FROM cu_f) AS rows_out, (SELECT count(*) FILTER (WHERE (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (customer_zip_code_prefix IS NULL)) + count(*) FILTER (WHERE (customer_city IS NULL OR customer_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (customer_state IS NULL OR customer_state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) FROM raw_customers) AS missing_in, (SELECT count(*) FILTER (WHERE (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (customer_zip_code_prefix IS NULL)) + count(*) FILTER (WHERE (customer_city IS NULL OR customer_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (customer_state IS NULL OR customer_state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) FROM cu_f) AS missing_out
UNION ALL
SELECT 'customers' AS table_name, 2 AS step_no, 'dedup' AS step, (SELECT count(*) FROM cu_f) AS rows_in, (SELECT count(*) FROM cu_first) AS rows_out, (SELECT count(*) FILTER (WHERE (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (customer_zip_code_prefix IS NULL)) + count(*) FILTER (WHERE (customer_city IS NULL OR customer_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (customer_state IS NULL OR customer_state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) FROM cu_f) AS missing_in, (SELECT count(*) FILTER (WHERE (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (customer_zip_code_prefix IS NULL)) + count(*) FILTER (WHERE (customer_city IS NULL OR customer_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (customer_state IS NULL OR customer_state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) FROM cu_first) AS missing_out
UNION ALL
SELECT 'customers' AS table_name, 3 AS step_no, 'text' AS step, (SELECT count(*) FROM cu_first) AS rows_in, (SELECT count(*) FROM clean_customers_pos) AS rows_out, (SELECT count(*) FILTER (WHERE (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (customer_zip_code_prefix IS NULL)) + count(*) FILTER (WHERE (customer_city IS NULL OR customer_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (customer_state IS NULL OR customer_state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) FROM cu_first) AS missing_in, (SELECT count(*) FILTER (WHERE (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (customer_zip_code_prefix IS NULL)) + count(*) FILTER (WHERE (customer_city IS NULL OR customer_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (customer_state IS NULL OR customer_state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) FROM clean_customers_pos) AS missing_out
UNION ALL
SELECT 'products' AS table_name, 1 AS step_no, 'missing' AS step, (SELECT count(*) FROM raw_products) AS rows_in, (SELECT count(*) FROM pr_f) AS rows_out, (SELECT count(*) FILTER (WHERE (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (product_category_name IS NULL OR product_category_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (product_name_lenght IS NULL OR isnan(product_name_lenght))) + count(*) FILTER (WHERE (product_description_lenght IS NULL OR isnan(product_description_lenght))) + count(*) FILTER (WHERE (product_photos_qty IS NULL OR isnan(product_photos_qty))) + count(*) FILTER (WHERE (product_weight_g IS NULL OR isnan(product_weight_g))) + count(*) FILTER (WHERE (product_length_cm IS NULL OR isnan(product_length_cm))) + count(*) FILTER (WHERE (product_height_cm IS NULL OR isnan(product_height_cm))) + count(*) FILTER (WHERE (product_width_cm IS NULL OR isnan(product_width_cm))) FROM raw_products) AS missing_in, (SELECT count(*) FILTER (WHERE (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (product_category_name IS NULL OR product_category_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (product_name_lenght IS NULL OR isnan(product_name_lenght))) + count(*) FILTER (WHERE (product_description_lenght IS NULL OR isnan(product_description_lenght))) + count(*) FILTER (WHERE (product_photos_qty IS NULL OR isnan(product_photos_qty))) + count(*) FILTER (WHERE (product_weight_g IS NULL OR isnan(product_weight_g))) + count(*) FILTER (WHERE (product_length_cm IS NULL OR isnan(product_length_cm))) + count(*) FILTER (WHERE (product_height_cm IS NULL OR isnan(product_height_cm))) + count(*) FILTER (WHERE (product_width_cm IS NULL OR isnan(product_width_cm))) FROM pr_f) AS missing_out
UNION ALL
SELECT 'products' AS table_name, 2 AS step_no, 'dedup' AS step, (SELECT count(*) FROM pr_f) AS rows_in, (SELECT count(*) FROM clean_products_pos) AS rows_out, (SELECT count(*) FILTER (WHERE (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (product_category_name IS NULL OR product_category_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (product_name_lenght IS NULL OR isnan(product_name_lenght))) + count(*) FILTER (WHERE (product_description_lenght IS NULL OR isnan(product_description_lenght))) + count(*) FILTER (WHERE (product_photos_qty IS NULL OR isnan(product_photos_qty))) + count(*) FILTER (WHERE (product_weight_g IS NULL OR isnan(product_weight_g))) + count(*) FILTER (WHERE (product_length_cm IS NULL OR isnan(product_length_cm))) + count(*) FILTER (WHERE (product_height_cm IS NULL OR isnan(product_height_cm))) + count(*) FILTER (WHERE (product_width_cm IS NULL OR isnan(product_width_cm))) FROM pr_f) AS missing_in, (SELECT count(*) FILTER (WHERE (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (product_category_name IS NULL OR product_category_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (product_name_lenght IS NULL OR isnan(product_name_lenght))) + count(*) FILTER (WHERE (product_description_lenght IS NULL OR isnan(product_description_lenght))) + count(*) FILTER (WHERE (product_photos_qty IS NULL OR isnan(product_photos_qty))) + count(*) FILTER (WHERE (product_weight_g IS NULL OR isnan(product_weight_g))) + count(*) FILTER (WHERE (product_length_cm IS NULL OR isnan(product_length_cm))) + count(*) FILTER (WHERE (product_height_cm IS NULL OR isnan(product_height_cm))) + count(*) FILTER (WHERE (product_width_cm IS NULL OR isnan(product_width_cm))) FROM clean_products_pos) AS missing_out
UNION ALL
SELECT 'order_items' AS table_name, 1 AS step_no, 'missing' AS step, (SELECT count(*) FROM raw_order_items) AS rows_in, (SELECT count(*) FROM li_f) AS rows_out, (SELECT count(*) FILTER (WHERE (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_item_id IS NULL)) + count(*) FILTER (WHERE (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (seller_id IS NULL OR seller_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (shipping_limit_date IS NULL OR shipping_limit_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (price IS NULL OR isnan(price))) + count(*) FILTER (WHERE (freight_value IS NULL OR isnan(freight_value))) FROM raw_order_items) AS missing_in, (SELECT count(*) FILTER (WHERE (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_item_id IS NULL)) + count(*) FILTER (WHERE (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (seller_id IS NULL OR seller_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (shipping_limit_date IS NULL OR shipping_limit_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (price IS NULL OR isnan(price))) + count(*) FILTER (WHERE (freight_value IS NULL OR isnan(freight_value))) FROM li_f) AS missing_out
UNION ALL
SELECT 'order_items' AS table_name, 2 AS step_no, 'dedup' AS step, (SELECT count(*) FROM li_f) AS rows_in, (SELECT count(*) FROM li_distinct) AS rows_out, (SELECT count(*) FILTER (WHERE (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_item_id IS NULL)) + count(*) FILTER (WHERE (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (seller_id IS NULL OR seller_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (shipping_limit_date IS NULL OR shipping_limit_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (price IS NULL OR isnan(price))) + count(*) FILTER (WHERE (freight_value IS NULL OR isnan(freight_value))) FROM li_f) AS missing_in, (SELECT count(*) FILTER (WHERE (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_item_id IS NULL)) + count(*) FILTER (WHERE (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (seller_id IS NULL OR seller_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (shipping_limit_date IS NULL OR shipping_limit_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (price IS NULL OR isnan(price))) + count(*) FILTER (WHERE (freight_value IS NULL OR isnan(freight_value))) FROM li_distinct) AS missing_out
UNION ALL
SELECT 'order_items' AS table_name, 3 AS step_no, 'negative' AS step, (SELECT count(*) FROM li_distinct) AS rows_in, (SELECT count(*) FROM clean_items_pos) AS rows_out, (SELECT count(*) FILTER (WHERE (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_item_id IS NULL)) + count(*) FILTER (WHERE (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (seller_id IS NULL OR seller_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (shipping_limit_date IS NULL OR shipping_limit_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (price IS NULL OR isnan(price))) + count(*) FILTER (WHERE (freight_value IS NULL OR isnan(freight_value))) FROM li_distinct) AS missing_in, (SELECT count(*) FILTER (WHERE (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (order_item_id IS NULL)) + count(*) FILTER (WHERE (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (seller_id IS NULL OR seller_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (shipping_limit_date IS NULL OR shipping_limit_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) + count(*) FILTER (WHERE (price IS NULL OR isnan(price))) + count(*) FILTER (WHERE (freight_value IS NULL OR isnan(freight_value))) FROM clean_items_pos) AS missing_out
)
SELECT table_name, step_no::INTEGER AS step_no, step, rows_in::BIGINT AS rows_in, rows_out::BIGINT AS rows_out,
       missing_in::BIGINT AS missing_in, missing_out::BIGINT AS missing_out
FROM audit

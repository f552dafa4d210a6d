-- The pipeline restated in DuckDB SQL: raw exports with their row order, the sequential
-- missing-value policy, cleaning, dimensions, fact and staging models. Query files append
-- their own SELECT (or further CTEs, starting with a comma) to this prefix.
WITH
cu_m AS (SELECT *, (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS cu_m1, (customer_zip_code_prefix IS NULL) AS cu_m2, (customer_city IS NULL OR customer_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS cu_m3, (customer_state IS NULL OR customer_state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS cu_m4 FROM (SELECT *, row_number() OVER () AS pos FROM raw_customers)),
cu_s1 AS (SELECT count(*) AS n, count(*) FILTER (WHERE cu_m1) AS m, NULL::DOUBLE AS med FROM cu_m WHERE TRUE),
cu_d1 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM cu_s1),
cu_s2 AS (SELECT count(*) AS n, count(*) FILTER (WHERE cu_m2) AS m, median(customer_zip_code_prefix::DOUBLE) FILTER (WHERE NOT cu_m2) AS med FROM cu_m WHERE NOT ((SELECT drop_ FROM cu_d1) AND cu_m1)),
cu_d2 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM cu_s2),
cu_s3 AS (SELECT count(*) AS n, count(*) FILTER (WHERE cu_m3) AS m, NULL::DOUBLE AS med FROM cu_m WHERE NOT ((SELECT drop_ FROM cu_d1) AND cu_m1) AND NOT ((SELECT drop_ FROM cu_d2) AND cu_m2)),
cu_d3 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM cu_s3),
cu_s4 AS (SELECT count(*) AS n, count(*) FILTER (WHERE cu_m4) AS m, NULL::DOUBLE AS med FROM cu_m WHERE NOT ((SELECT drop_ FROM cu_d1) AND cu_m1) AND NOT ((SELECT drop_ FROM cu_d2) AND cu_m2) AND NOT ((SELECT drop_ FROM cu_d3) AND cu_m3)),
cu_d4 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM cu_s4),
cu_f AS (SELECT pos, CASE WHEN cu_m1 AND (SELECT fill FROM cu_d1) THEN 'Unknown' ELSE customer_id END AS customer_id, CASE WHEN cu_m2 AND (SELECT fill FROM cu_d2) THEN round_even((SELECT med FROM cu_d2), 0)::INTEGER ELSE customer_zip_code_prefix END AS customer_zip_code_prefix, CASE WHEN cu_m3 AND (SELECT fill FROM cu_d3) THEN 'Unknown' ELSE customer_city END AS customer_city, CASE WHEN cu_m4 AND (SELECT fill FROM cu_d4) THEN 'Unknown' ELSE customer_state END AS customer_state FROM cu_m WHERE NOT ((SELECT drop_ FROM cu_d1) AND cu_m1) AND NOT ((SELECT drop_ FROM cu_d2) AND cu_m2) AND NOT ((SELECT drop_ FROM cu_d3) AND cu_m3) AND NOT ((SELECT drop_ FROM cu_d4) AND cu_m4)),
cu_policy AS (SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, 1 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_unknown' END AS action, CASE WHEN fill AND 'fill_unknown' = 'fill_median' THEN med END AS fill_value FROM cu_d1 UNION ALL SELECT 'raw_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 2 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_median' END AS action, CASE WHEN fill AND 'fill_median' = 'fill_median' THEN med END AS fill_value FROM cu_d2 UNION ALL SELECT 'raw_customers' AS table_name, 'customer_city' AS column_name, 3 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_unknown' END AS action, CASE WHEN fill AND 'fill_unknown' = 'fill_median' THEN med END AS fill_value FROM cu_d3 UNION ALL SELECT 'raw_customers' AS table_name, 'customer_state' AS column_name, 4 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_unknown' END AS action, CASE WHEN fill AND 'fill_unknown' = 'fill_median' THEN med END AS fill_value FROM cu_d4),
pr_m AS (SELECT *, (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS pr_m1, (product_category_name IS NULL OR product_category_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS pr_m2, (product_name_lenght IS NULL OR isnan(product_name_lenght)) AS pr_m3, (product_description_lenght IS NULL OR isnan(product_description_lenght)) AS pr_m4, (product_photos_qty IS NULL OR isnan(product_photos_qty)) AS pr_m5, (product_weight_g IS NULL OR isnan(product_weight_g)) AS pr_m6, (product_length_cm IS NULL OR isnan(product_length_cm)) AS pr_m7, (product_height_cm IS NULL OR isnan(product_height_cm)) AS pr_m8, (product_width_cm IS NULL OR isnan(product_width_cm)) AS pr_m9 FROM (SELECT *, row_number() OVER () AS pos FROM raw_products)),
pr_s1 AS (SELECT count(*) AS n, count(*) FILTER (WHERE pr_m1) AS m, NULL::DOUBLE AS med FROM pr_m WHERE TRUE),
pr_d1 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM pr_s1),
pr_s2 AS (SELECT count(*) AS n, count(*) FILTER (WHERE pr_m2) AS m, NULL::DOUBLE AS med FROM pr_m WHERE NOT ((SELECT drop_ FROM pr_d1) AND pr_m1)),
pr_d2 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM pr_s2),
pr_s3 AS (SELECT count(*) AS n, count(*) FILTER (WHERE pr_m3) AS m, median(product_name_lenght::DOUBLE) FILTER (WHERE NOT pr_m3) AS med FROM pr_m WHERE NOT ((SELECT drop_ FROM pr_d1) AND pr_m1) AND NOT ((SELECT drop_ FROM pr_d2) AND pr_m2)),
pr_d3 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM pr_s3),
pr_s4 AS (SELECT count(*) AS n, count(*) FILTER (WHERE pr_m4) AS m, median(product_description_lenght::DOUBLE) FILTER (WHERE NOT pr_m4) AS med FROM pr_m WHERE NOT ((SELECT drop_ FROM pr_d1) AND pr_m1) AND NOT ((SELECT drop_ FROM pr_d2) AND pr_m2) AND NOT ((SELECT drop_ FROM pr_d3) AND pr_m3)),
pr_d4 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM pr_s4),
pr_s5 AS (SELECT count(*) AS n, count(*) FILTER (WHERE pr_m5) AS m, median(product_photos_qty::DOUBLE) FILTER (WHERE NOT pr_m5) AS med FROM pr_m WHERE NOT ((SELECT drop_ FROM pr_d1) AND pr_m1) AND NOT ((SELECT drop_ FROM pr_d2) AND pr_m2) AND NOT ((SELECT drop_ FROM pr_d3) AND pr_m3) AND NOT ((SELECT drop_ FROM pr_d4) AND pr_m4)),
pr_d5 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM pr_s5),
pr_s6 AS (SELECT count(*) AS n, count(*) FILTER (WHERE pr_m6) AS m, median(product_weight_g::DOUBLE) FILTER (WHERE NOT pr_m6) AS med FROM pr_m WHERE NOT ((SELECT drop_ FROM pr_d1) AND pr_m1) AND NOT ((SELECT drop_ FROM pr_d2) AND pr_m2) AND NOT ((SELECT drop_ FROM pr_d3) AND pr_m3) AND NOT ((SELECT drop_ FROM pr_d4) AND pr_m4) AND NOT ((SELECT drop_ FROM pr_d5) AND pr_m5)),
pr_d6 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM pr_s6),
pr_s7 AS (SELECT count(*) AS n, count(*) FILTER (WHERE pr_m7) AS m, median(product_length_cm::DOUBLE) FILTER (WHERE NOT pr_m7) AS med FROM pr_m WHERE NOT ((SELECT drop_ FROM pr_d1) AND pr_m1) AND NOT ((SELECT drop_ FROM pr_d2) AND pr_m2) AND NOT ((SELECT drop_ FROM pr_d3) AND pr_m3) AND NOT ((SELECT drop_ FROM pr_d4) AND pr_m4) AND NOT ((SELECT drop_ FROM pr_d5) AND pr_m5) AND NOT ((SELECT drop_ FROM pr_d6) AND pr_m6)),
pr_d7 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM pr_s7),
pr_s8 AS (SELECT count(*) AS n, count(*) FILTER (WHERE pr_m8) AS m, median(product_height_cm::DOUBLE) FILTER (WHERE NOT pr_m8) AS med FROM pr_m WHERE NOT ((SELECT drop_ FROM pr_d1) AND pr_m1) AND NOT ((SELECT drop_ FROM pr_d2) AND pr_m2) AND NOT ((SELECT drop_ FROM pr_d3) AND pr_m3) AND NOT ((SELECT drop_ FROM pr_d4) AND pr_m4) AND NOT ((SELECT drop_ FROM pr_d5) AND pr_m5) AND NOT ((SELECT drop_ FROM pr_d6) AND pr_m6) AND NOT ((SELECT drop_ FROM pr_d7) AND pr_m7)),
pr_d8 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM pr_s8),
pr_s9 AS (SELECT count(*) AS n, count(*) FILTER (WHERE pr_m9) AS m, median(product_width_cm::DOUBLE) FILTER (WHERE NOT pr_m9) AS med FROM pr_m WHERE NOT ((SELECT drop_ FROM pr_d1) AND pr_m1) AND NOT ((SELECT drop_ FROM pr_d2) AND pr_m2) AND NOT ((SELECT drop_ FROM pr_d3) AND pr_m3) AND NOT ((SELECT drop_ FROM pr_d4) AND pr_m4) AND NOT ((SELECT drop_ FROM pr_d5) AND pr_m5) AND NOT ((SELECT drop_ FROM pr_d6) AND pr_m6) AND NOT ((SELECT drop_ FROM pr_d7) AND pr_m7) AND NOT ((SELECT drop_ FROM pr_d8) AND pr_m8)),
pr_d9 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM pr_s9),
pr_f AS (SELECT pos, CASE WHEN pr_m1 AND (SELECT fill FROM pr_d1) THEN 'Unknown' ELSE product_id END AS product_id, CASE WHEN pr_m2 AND (SELECT fill FROM pr_d2) THEN 'Unknown' ELSE product_category_name END AS product_category_name, CASE WHEN pr_m3 AND (SELECT fill FROM pr_d3) THEN (SELECT med FROM pr_d3) ELSE product_name_lenght END AS product_name_lenght, CASE WHEN pr_m4 AND (SELECT fill FROM pr_d4) THEN (SELECT med FROM pr_d4) ELSE product_description_lenght END AS product_description_lenght, CASE WHEN pr_m5 AND (SELECT fill FROM pr_d5) THEN (SELECT med FROM pr_d5) ELSE product_photos_qty END AS product_photos_qty, CASE WHEN pr_m6 AND (SELECT fill FROM pr_d6) THEN (SELECT med FROM pr_d6) ELSE product_weight_g END AS product_weight_g, CASE WHEN pr_m7 AND (SELECT fill FROM pr_d7) THEN (SELECT med FROM pr_d7) ELSE product_length_cm END AS product_length_cm, CASE WHEN pr_m8 AND (SELECT fill FROM pr_d8) THEN (SELECT med FROM pr_d8) ELSE product_height_cm END AS product_height_cm, CASE WHEN pr_m9 AND (SELECT fill FROM pr_d9) THEN (SELECT med FROM pr_d9) ELSE product_width_cm END AS product_width_cm FROM pr_m WHERE NOT ((SELECT drop_ FROM pr_d1) AND pr_m1) AND NOT ((SELECT drop_ FROM pr_d2) AND pr_m2) AND NOT ((SELECT drop_ FROM pr_d3) AND pr_m3) AND NOT ((SELECT drop_ FROM pr_d4) AND pr_m4) AND NOT ((SELECT drop_ FROM pr_d5) AND pr_m5) AND NOT ((SELECT drop_ FROM pr_d6) AND pr_m6) AND NOT ((SELECT drop_ FROM pr_d7) AND pr_m7) AND NOT ((SELECT drop_ FROM pr_d8) AND pr_m8) AND NOT ((SELECT drop_ FROM pr_d9) AND pr_m9)),
pr_policy AS (SELECT 'raw_products' AS table_name, 'product_id' AS column_name, 1 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_unknown' END AS action, CASE WHEN fill AND 'fill_unknown' = 'fill_median' THEN med END AS fill_value FROM pr_d1 UNION ALL SELECT 'raw_products' AS table_name, 'product_category_name' AS column_name, 2 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_unknown' END AS action, CASE WHEN fill AND 'fill_unknown' = 'fill_median' THEN med END AS fill_value FROM pr_d2 UNION ALL SELECT 'raw_products' AS table_name, 'product_name_lenght' AS column_name, 3 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_median' END AS action, CASE WHEN fill AND 'fill_median' = 'fill_median' THEN med END AS fill_value FROM pr_d3 UNION ALL SELECT 'raw_products' AS table_name, 'product_description_lenght' AS column_name, 4 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_median' END AS action, CASE WHEN fill AND 'fill_median' = 'fill_median' THEN med END AS fill_value FROM pr_d4 UNION ALL SELECT 'raw_products' AS table_name, 'product_photos_qty' AS column_name, 5 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_median' END AS action, CASE WHEN fill AND 'fill_median' = 'fill_median' THEN med END AS fill_value FROM pr_d5 UNION ALL SELECT 'raw_products' AS table_name, 'product_weight_g' AS column_name, 6 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_median' END AS action, CASE WHEN fill AND 'fill_median' = 'fill_median' THEN med END AS fill_value FROM pr_d6 UNION ALL SELECT 'raw_products' AS table_name, 'product_length_cm' AS column_name, 7 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_median' END AS action, CASE WHEN fill AND 'fill_median' = 'fill_median' THEN med END AS fill_value FROM pr_d7 UNION ALL SELECT 'raw_products' AS table_name, 'product_height_cm' AS column_name, 8 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_median' END AS action, CASE WHEN fill AND 'fill_median' = 'fill_median' THEN med END AS fill_value FROM pr_d8 UNION ALL SELECT 'raw_products' AS table_name, 'product_width_cm' AS column_name, 9 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_median' END AS action, CASE WHEN fill AND 'fill_median' = 'fill_median' THEN med END AS fill_value FROM pr_d9),
od_m AS (SELECT *, (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS od_m1, (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS od_m2, (order_status IS NULL OR order_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS od_m3, (order_purchase_timestamp IS NULL OR order_purchase_timestamp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS od_m4, (order_approved_at IS NULL OR order_approved_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS od_m5, (order_delivered_carrier_date IS NULL OR order_delivered_carrier_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS od_m6, (order_delivered_customer_date IS NULL OR order_delivered_customer_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS od_m7, (order_estimated_delivery_date IS NULL OR order_estimated_delivery_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS od_m8 FROM (SELECT *, row_number() OVER () AS pos FROM raw_orders)),
od_s1 AS (SELECT count(*) AS n, count(*) FILTER (WHERE od_m1) AS m, NULL::DOUBLE AS med FROM od_m WHERE TRUE),
od_d1 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM od_s1),
od_s2 AS (SELECT count(*) AS n, count(*) FILTER (WHERE od_m2) AS m, NULL::DOUBLE AS med FROM od_m WHERE NOT ((SELECT drop_ FROM od_d1) AND od_m1)),
od_d2 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM od_s2),
od_s3 AS (SELECT count(*) AS n, count(*) FILTER (WHERE od_m3) AS m, NULL::DOUBLE AS med FROM od_m WHERE NOT ((SELECT drop_ FROM od_d1) AND od_m1) AND NOT ((SELECT drop_ FROM od_d2) AND od_m2)),
od_d3 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM od_s3),
od_s4 AS (SELECT count(*) AS n, count(*) FILTER (WHERE od_m4) AS m, NULL::DOUBLE AS med FROM od_m WHERE NOT ((SELECT drop_ FROM od_d1) AND od_m1) AND NOT ((SELECT drop_ FROM od_d2) AND od_m2) AND NOT ((SELECT drop_ FROM od_d3) AND od_m3)),
od_d4 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM od_s4),
od_s5 AS (SELECT count(*) AS n, count(*) FILTER (WHERE od_m5) AS m, NULL::DOUBLE AS med FROM od_m WHERE NOT ((SELECT drop_ FROM od_d1) AND od_m1) AND NOT ((SELECT drop_ FROM od_d2) AND od_m2) AND NOT ((SELECT drop_ FROM od_d3) AND od_m3) AND NOT ((SELECT drop_ FROM od_d4) AND od_m4)),
od_d5 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM od_s5),
od_s6 AS (SELECT count(*) AS n, count(*) FILTER (WHERE od_m6) AS m, NULL::DOUBLE AS med FROM od_m WHERE NOT ((SELECT drop_ FROM od_d1) AND od_m1) AND NOT ((SELECT drop_ FROM od_d2) AND od_m2) AND NOT ((SELECT drop_ FROM od_d3) AND od_m3) AND NOT ((SELECT drop_ FROM od_d4) AND od_m4) AND NOT ((SELECT drop_ FROM od_d5) AND od_m5)),
od_d6 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM od_s6),
od_s7 AS (SELECT count(*) AS n, count(*) FILTER (WHERE od_m7) AS m, NULL::DOUBLE AS med FROM od_m WHERE NOT ((SELECT drop_ FROM od_d1) AND od_m1) AND NOT ((SELECT drop_ FROM od_d2) AND od_m2) AND NOT ((SELECT drop_ FROM od_d3) AND od_m3) AND NOT ((SELECT drop_ FROM od_d4) AND od_m4) AND NOT ((SELECT drop_ FROM od_d5) AND od_m5) AND NOT ((SELECT drop_ FROM od_d6) AND od_m6)),
od_d7 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM od_s7),
od_s8 AS (SELECT count(*) AS n, count(*) FILTER (WHERE od_m8) AS m, NULL::DOUBLE AS med FROM od_m WHERE NOT ((SELECT drop_ FROM od_d1) AND od_m1) AND NOT ((SELECT drop_ FROM od_d2) AND od_m2) AND NOT ((SELECT drop_ FROM od_d3) AND od_m3) AND NOT ((SELECT drop_ FROM od_d4) AND od_m4) AND NOT ((SELECT drop_ FROM od_d5) AND od_m5) AND NOT ((SELECT drop_ FROM od_d6) AND od_m6) AND NOT ((SELECT drop_ FROM od_d7) AND od_m7)),
od_d8 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM od_s8),
od_f AS (SELECT pos, CASE WHEN od_m1 AND (SELECT fill FROM od_d1) THEN 'Unknown' ELSE order_id END AS order_id, CASE WHEN od_m2 AND (SELECT fill FROM od_d2) THEN 'Unknown' ELSE customer_id END AS customer_id, CASE WHEN od_m3 AND (SELECT fill FROM od_d3) THEN 'Unknown' ELSE order_status END AS order_status, CASE WHEN od_m4 AND (SELECT fill FROM od_d4) THEN 'Unknown' ELSE order_purchase_timestamp END AS order_purchase_timestamp, CASE WHEN od_m5 AND (SELECT fill FROM od_d5) THEN 'Unknown' ELSE order_approved_at END AS order_approved_at, CASE WHEN od_m6 AND (SELECT fill FROM od_d6) THEN 'Unknown' ELSE order_delivered_carrier_date END AS order_delivered_carrier_date, CASE WHEN od_m7 AND (SELECT fill FROM od_d7) THEN 'Unknown' ELSE order_delivered_customer_date END AS order_delivered_customer_date, CASE WHEN od_m8 AND (SELECT fill FROM od_d8) THEN 'Unknown' ELSE order_estimated_delivery_date END AS order_estimated_delivery_date FROM od_m WHERE NOT ((SELECT drop_ FROM od_d1) AND od_m1) AND NOT ((SELECT drop_ FROM od_d2) AND od_m2) AND NOT ((SELECT drop_ FROM od_d3) AND od_m3) AND NOT ((SELECT drop_ FROM od_d4) AND od_m4) AND NOT ((SELECT drop_ FROM od_d5) AND od_m5) AND NOT ((SELECT drop_ FROM od_d6) AND od_m6) AND NOT ((SELECT drop_ FROM od_d7) AND od_m7) AND NOT ((SELECT drop_ FROM od_d8) AND od_m8)),
od_policy AS (SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, 1 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_unknown' END AS action, CASE WHEN fill AND 'fill_unknown' = 'fill_median' THEN med END AS fill_value FROM od_d1 UNION ALL SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, 2 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_unknown' END AS action, CASE WHEN fill AND 'fill_unknown' = 'fill_median' THEN med END AS fill_value FROM od_d2 UNION ALL SELECT 'raw_orders' AS table_name, 'order_status' AS column_name, 3 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_unknown' END AS action, CASE WHEN fill AND 'fill_unknown' = 'fill_median' THEN med END AS fill_value FROM od_d3 UNION ALL SELECT 'raw_orders' AS table_name, 'order_purchase_timestamp' AS column_name, 4 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_unknown' END AS action, CASE WHEN fill AND 'fill_unknown' = 'fill_median' THEN med END AS fill_value FROM od_d4 UNION ALL SELECT 'raw_orders' AS table_name, 'order_approved_at' AS column_name, 5 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_unknown' END AS action, CASE WHEN fill AND 'fill_unknown' = 'fill_median' THEN med END AS fill_value FROM od_d5 UNION ALL SELECT 'raw_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, 6 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_unknown' END AS action, CASE WHEN fill AND 'fill_unknown' = 'fill_median' THEN med END AS fill_value FROM od_d6 UNION ALL SELECT 'raw_orders' AS table_name, 'order_delivered_customer_date' AS column_name, 7 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_unknown' END AS action, CASE WHEN fill AND 'fill_unknown' = 'fill_median' THEN med END AS fill_value FROM od_d7 UNION ALL SELECT 'raw_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, 8 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_unknown' END AS action, CASE WHEN fill AND 'fill_unknown' = 'fill_median' THEN med END AS fill_value FROM od_d8),
li_m AS (SELECT *, (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS li_m1, (order_item_id IS NULL) AS li_m2, (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS li_m3, (seller_id IS NULL OR seller_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS li_m4, (shipping_limit_date IS NULL OR shipping_limit_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS li_m5, (price IS NULL OR isnan(price)) AS li_m6, (freight_value IS NULL OR isnan(freight_value)) AS li_m7 FROM (SELECT *, row_number() OVER () AS pos FROM raw_order_items)),
li_s1 AS (SELECT count(*) AS n, count(*) FILTER (WHERE li_m1) AS m, NULL::DOUBLE AS med FROM li_m WHERE TRUE),
li_d1 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM li_s1),
li_s2 AS (SELECT count(*) AS n, count(*) FILTER (WHERE li_m2) AS m, median(order_item_id::DOUBLE) FILTER (WHERE NOT li_m2) AS med FROM li_m WHERE NOT ((SELECT drop_ FROM li_d1) AND li_m1)),
li_d2 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM li_s2),
li_s3 AS (SELECT count(*) AS n, count(*) FILTER (WHERE li_m3) AS m, NULL::DOUBLE AS med FROM li_m WHERE NOT ((SELECT drop_ FROM li_d1) AND li_m1) AND NOT ((SELECT drop_ FROM li_d2) AND li_m2)),
li_d3 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM li_s3),
li_s4 AS (SELECT count(*) AS n, count(*) FILTER (WHERE li_m4) AS m, NULL::DOUBLE AS med FROM li_m WHERE NOT ((SELECT drop_ FROM li_d1) AND li_m1) AND NOT ((SELECT drop_ FROM li_d2) AND li_m2) AND NOT ((SELECT drop_ FROM li_d3) AND li_m3)),
li_d4 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM li_s4),
li_s5 AS (SELECT count(*) AS n, count(*) FILTER (WHERE li_m5) AS m, NULL::DOUBLE AS med FROM li_m WHERE NOT ((SELECT drop_ FROM li_d1) AND li_m1) AND NOT ((SELECT drop_ FROM li_d2) AND li_m2) AND NOT ((SELECT drop_ FROM li_d3) AND li_m3) AND NOT ((SELECT drop_ FROM li_d4) AND li_m4)),
li_d5 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM li_s5),
li_s6 AS (SELECT count(*) AS n, count(*) FILTER (WHERE li_m6) AS m, median(price::DOUBLE) FILTER (WHERE NOT li_m6) AS med FROM li_m WHERE NOT ((SELECT drop_ FROM li_d1) AND li_m1) AND NOT ((SELECT drop_ FROM li_d2) AND li_m2) AND NOT ((SELECT drop_ FROM li_d3) AND li_m3) AND NOT ((SELECT drop_ FROM li_d4) AND li_m4) AND NOT ((SELECT drop_ FROM li_d5) AND li_m5)),
li_d6 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM li_s6),
li_s7 AS (SELECT count(*) AS n, count(*) FILTER (WHERE li_m7) AS m, median(freight_value::DOUBLE) FILTER (WHERE NOT li_m7) AS med FROM li_m WHERE NOT ((SELECT drop_ FROM li_d1) AND li_m1) AND NOT ((SELECT drop_ FROM li_d2) AND li_m2) AND NOT ((SELECT drop_ FROM li_d3) AND li_m3) AND NOT ((SELECT drop_ FROM li_d4) AND li_m4) AND NOT ((SELECT drop_ FROM li_d5) AND li_m5) AND NOT ((SELECT drop_ FROM li_d6) AND li_m6)),
li_d7 AS (SELECT n, m, med, m > 0 AND 100 * m < 5 * n AS drop_, m > 0 AND NOT (100 * m < 5 * n) AS fill FROM li_s7),
li_f AS (SELECT pos, CASE WHEN li_m1 AND (SELECT fill FROM li_d1) THEN 'Unknown' ELSE order_id END AS order_id, CASE WHEN li_m2 AND (SELECT fill FROM li_d2) THEN round_even((SELECT med FROM li_d2), 0)::INTEGER ELSE order_item_id END AS order_item_id, CASE WHEN li_m3 AND (SELECT fill FROM li_d3) THEN 'Unknown' ELSE product_id END AS product_id, CASE WHEN li_m4 AND (SELECT fill FROM li_d4) THEN 'Unknown' ELSE seller_id END AS seller_id, CASE WHEN li_m5 AND (SELECT fill FROM li_d5) THEN 'Unknown' ELSE shipping_limit_date END AS shipping_limit_date, CASE WHEN li_m6 AND (SELECT fill FROM li_d6) THEN (SELECT med FROM li_d6) ELSE price END AS price, CASE WHEN li_m7 AND (SELECT fill FROM li_d7) THEN (SELECT med FROM li_d7) ELSE freight_value END AS freight_value FROM li_m WHERE NOT ((SELECT drop_ FROM li_d1) AND li_m1) AND NOT ((SELECT drop_ FROM li_d2) AND li_m2) AND NOT ((SELECT drop_ FROM li_d3) AND li_m3) AND NOT ((SELECT drop_ FROM li_d4) AND li_m4) AND NOT ((SELECT drop_ FROM li_d5) AND li_m5) AND NOT ((SELECT drop_ FROM li_d6) AND li_m6) AND NOT ((SELECT drop_ FROM li_d7) AND li_m7)),
li_policy AS (SELECT 'raw_order_items' AS table_name, 'order_id' AS column_name, 1 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_unknown' END AS action, CASE WHEN fill AND 'fill_unknown' = 'fill_median' THEN med END AS fill_value FROM li_d1 UNION ALL SELECT 'raw_order_items' AS table_name, 'order_item_id' AS column_name, 2 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_median' END AS action, CASE WHEN fill AND 'fill_median' = 'fill_median' THEN med END AS fill_value FROM li_d2 UNION ALL SELECT 'raw_order_items' AS table_name, 'product_id' AS column_name, 3 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_unknown' END AS action, CASE WHEN fill AND 'fill_unknown' = 'fill_median' THEN med END AS fill_value FROM li_d3 UNION ALL SELECT 'raw_order_items' AS table_name, 'seller_id' AS column_name, 4 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_unknown' END AS action, CASE WHEN fill AND 'fill_unknown' = 'fill_median' THEN med END AS fill_value FROM li_d4 UNION ALL SELECT 'raw_order_items' AS table_name, 'shipping_limit_date' AS column_name, 5 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_unknown' END AS action, CASE WHEN fill AND 'fill_unknown' = 'fill_median' THEN med END AS fill_value FROM li_d5 UNION ALL SELECT 'raw_order_items' AS table_name, 'price' AS column_name, 6 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_median' END AS action, CASE WHEN fill AND 'fill_median' = 'fill_median' THEN med END AS fill_value FROM li_d6 UNION ALL SELECT 'raw_order_items' AS table_name, 'freight_value' AS column_name, 7 AS ordinal, n AS rows_at_turn, m AS missing_at_turn, CASE WHEN m = 0 THEN 'none' WHEN drop_ THEN 'drop' ELSE 'fill_median' END AS action, CASE WHEN fill AND 'fill_median' = 'fill_median' THEN med END AS fill_value FROM li_d7),
clean_customers_pos AS (SELECT pos, customer_id, customer_zip_code_prefix, regexp_replace(lower(customer_city), '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS customer_city, regexp_replace(lower(customer_state), '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS customer_state FROM cu_f QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pos) = 1),
clean_products_pos AS (SELECT * FROM pr_f QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY pos) = 1),
od_parsed AS (SELECT pos, order_id, customer_id, order_status, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp, CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS order_approved_at, CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date, CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date, CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date FROM od_f),
clean_orders_pos AS (SELECT pos, order_id, customer_id, regexp_replace(lower(order_status), '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM od_parsed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pos) = 1),
clean_items_pos AS (SELECT min(pos) AS pos, order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM li_f GROUP BY ALL HAVING NOT coalesce(price < 0, FALSE)),
dim_customers AS (SELECT row_number() OVER (ORDER BY pos) AS customer_key, customer_id, customer_city, customer_state, customer_zip_code_prefix FROM clean_customers_pos),
dim_products AS (SELECT row_number() OVER (ORDER BY pos) AS product_key, product_id, product_category_name, round_even(product_name_lenght, 0)::INTEGER AS product_name_lenght, round_even(product_description_lenght, 0)::INTEGER AS product_description_lenght, round_even(product_photos_qty, 0)::INTEGER AS product_photos_qty, round_even(product_weight_g, 0)::INTEGER AS product_weight_g, round_even(product_length_cm, 0)::INTEGER AS product_length_cm, round_even(product_height_cm, 0)::INTEGER AS product_height_cm, round_even(product_width_cm, 0)::INTEGER AS product_width_cm FROM clean_products_pos),
dim_date AS (SELECT (d - DATE '2016-01-01') + 1 AS date_key, d AS date, year(d) AS year, quarter(d) AS quarter, month(d) AS month, strftime(d, '%B') AS month_name, day(d) AS day, isodow(d) AS day_of_week, strftime(d, '%A') AS day_name, weekofyear(d) AS week_of_year, isodow(d) >= 6 AS is_weekend FROM (SELECT unnest(generate_series(DATE '2016-01-01', DATE '2018-12-31', INTERVAL 1 DAY))::DATE AS d)),
resolved_lines AS (SELECT i.pos, i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value, o.order_status, o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date, c.customer_key, p.product_key, dd.date_key AS order_date_key, c.customer_key IS NULL AS missing_customer, p.product_key IS NULL AS missing_product, dd.date_key IS NULL AS missing_date FROM clean_items_pos i LEFT JOIN clean_orders_pos o ON i.order_id = o.order_id LEFT JOIN dim_customers c ON o.customer_id = c.customer_id LEFT JOIN dim_products p ON i.product_id = p.product_id LEFT JOIN dim_date dd ON CAST(o.order_purchase_timestamp AS DATE) = dd.date),
fact_orders AS (SELECT row_number() OVER (ORDER BY pos) AS order_key, order_id, customer_key, product_key, order_date_key, order_item_id, price::VARCHAR::DECIMAL(10,2) AS price, freight_value::VARCHAR::DECIMAL(10,2) AS freight_value, NULL::INTEGER AS quantity, order_status, seller_id, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM resolved_lines WHERE NOT (missing_customer OR missing_product OR missing_date)),
stg_customers AS (SELECT customer_key, customer_id, array_to_string(list_transform(regexp_extract_all(customer_city, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS customer_city, upper(customer_state) AS customer_state, customer_zip_code_prefix, coalesce(customer_state = 'sp', FALSE) AS is_sao_paulo, coalesce(customer_state IN ('sp', 'rj', 'mg'), FALSE) AS is_top_3_state FROM dim_customers),
stg_products AS (SELECT product_key, product_id, array_to_string(list_transform(regexp_extract_all(replace(product_category_name, '_', ' '), '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS product_category_clean, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm, product_length_cm::BIGINT * product_height_cm::BIGINT * product_width_cm::BIGINT AS product_volume_cm3, CASE WHEN product_weight_g < 500 THEN 'Light' WHEN product_weight_g < 2000 THEN 'Medium' WHEN product_weight_g < 10000 THEN 'Heavy' ELSE 'Very Heavy' END AS weight_category, CASE WHEN product_length_cm::BIGINT * product_height_cm::BIGINT * product_width_cm::BIGINT < 1000 THEN 'Small' WHEN product_length_cm::BIGINT * product_height_cm::BIGINT * product_width_cm::BIGINT < 10000 THEN 'Medium' ELSE 'Large' END AS size_category FROM dim_products WHERE product_category_name IS NOT NULL),
stg_orders AS (SELECT order_key, order_id, customer_key, product_key, order_date_key, order_item_id, price, freight_value, (price + freight_value)::DECIMAL(11,2) AS total_amount, order_status, seller_id, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, date_sub('day', order_purchase_timestamp, order_delivered_customer_date)::BIGINT AS delivery_days, CASE WHEN order_delivered_customer_date IS NULL THEN NULL WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 'On Time' ELSE 'Late' END AS delivery_status, ((sign(epoch(order_approved_at) - epoch(order_purchase_timestamp)) * ((2 * abs((epoch(order_approved_at) - epoch(order_purchase_timestamp))::HUGEINT * 100) + 3600) // 7200)) / 100)::DECIMAL(12,2) AS approval_hours FROM fact_orders WHERE order_status = 'delivered')


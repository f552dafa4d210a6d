, q_agg AS (SELECT customer_key, count(DISTINCT order_id) AS total_orders, sum(price) AS total_revenue FROM stg_orders GROUP BY customer_key),
q_customers AS (SELECT c.customer_key, a.total_orders, a.total_revenue,
                       CASE WHEN a.total_orders = 1 THEN 'One-time' WHEN a.total_orders BETWEEN 2 AND 3 THEN 'Occasional' ELSE 'Frequent' END AS customer_segment
                FROM stg_customers c JOIN q_agg a ON c.customer_key = a.customer_key),
q_pagg AS (SELECT product_key, count(DISTINCT order_id) AS t FROM stg_orders GROUP BY product_key),
q_products AS (SELECT p.product_key,
                      CASE WHEN coalesce(a.t, 0) >= 100 THEN 'Best Seller' WHEN coalesce(a.t, 0) >= 50 THEN 'Popular'
                           WHEN coalesce(a.t, 0) >= 10 THEN 'Regular' WHEN coalesce(a.t, 0) > 0 THEN 'Slow Moving' ELSE 'Never Sold' END AS performance_category
               FROM stg_products p LEFT JOIN q_pagg a ON p.product_key = a.product_key),
q_months AS (SELECT make_date(d.year, d.month, 1) AS month_date, sum(s.price) AS total_revenue
             FROM stg_orders s JOIN dim_date d ON s.order_date_key = d.date_key GROUP BY d.year, d.month),
qs AS (
SELECT 'dim_customers' AS table_name, 'customer_key' AS column_name, 'unique' AS test_name, 'error' AS severity, (SELECT count(*) FROM (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1)) AS f
UNION ALL
SELECT 'dim_customers' AS table_name, 'customer_key' AS column_name, 'not_null' AS test_name, 'error' AS severity, (SELECT count(*) FROM dim_customers WHERE customer_key IS NULL) AS f
UNION ALL
SELECT 'dim_products' AS table_name, 'product_key' AS column_name, 'unique' AS test_name, 'error' AS severity, (SELECT count(*) FROM (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1)) AS f
UNION ALL
SELECT 'dim_products' AS table_name, 'product_key' AS column_name, 'not_null' AS test_name, 'error' AS severity, (SELECT count(*) FROM dim_products WHERE product_key IS NULL) AS f
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_key' AS column_name, 'unique' AS test_name, 'error' AS severity, (SELECT count(*) FROM (SELECT customer_key FROM stg_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1)) AS f
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_key' AS column_name, 'not_null' AS test_name, 'error' AS severity, (SELECT count(*) FROM stg_customers WHERE customer_key IS NULL) AS f
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_id' AS column_name, 'unique' AS test_name, 'error' AS severity, (SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS f
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS test_name, 'error' AS severity, (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL) AS f
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_state' AS column_name, 'not_null' AS test_name, 'error' AS severity, (SELECT count(*) FROM stg_customers WHERE customer_state IS NULL) AS f
UNION ALL
SELECT 'stg_customers' AS table_name, 'is_sao_paulo' AS column_name, 'not_null' AS test_name, 'error' AS severity, (SELECT count(*) FROM stg_customers WHERE is_sao_paulo IS NULL) AS f
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_state' AS column_name, 'accepted_values' AS test_name, 'error' AS severity, (SELECT count(DISTINCT CAST(customer_state AS VARCHAR)) FROM stg_customers WHERE customer_state IS NOT NULL AND CAST(customer_state AS VARCHAR) NOT IN ('SP', 'RJ', 'MG', 'RS', 'PR', 'SC', 'BA', 'DF', 'GO', 'ES', 'PE', 'CE', 'PA', 'MT', 'MA', 'MS', 'PB', 'RN', 'AL', 'PI', 'SE', 'RO', 'TO', 'AC', 'AM', 'AP', 'RR')) AS f
UNION ALL
SELECT 'stg_customers' AS table_name, 'is_sao_paulo' AS column_name, 'accepted_values' AS test_name, 'error' AS severity, (SELECT count(DISTINCT CAST(is_sao_paulo AS VARCHAR)) FROM stg_customers WHERE is_sao_paulo IS NOT NULL AND CAST(is_sao_paulo AS VARCHAR) NOT IN ('true', 'false')) AS f
UNION ALL
SELECT 'stg_orders' AS table_name, 'order_key' AS column_name, 'unique' AS test_name, 'error' AS severity, (SELECT count(*) FROM (SELECT order_key FROM stg_orders WHERE order_key IS NOT NULL GROUP BY order_key HAVING count(*) > 1)) AS f
UNION ALL
SELECT 'stg_orders' AS table_name, 'order_key' AS column_name, 'not_null' AS test_name, 'error' AS severity, (SELECT count(*) FROM stg_orders WHERE order_key IS NULL) AS f
UNION ALL
SELECT 'stg_orders' AS table_name, 'customer_key' AS column_name, 'not_null' AS test_name, 'error' AS severity, (SELECT count(*) FROM stg_orders WHERE customer_key IS NULL) AS f
UNION ALL
SELECT 'stg_orders' AS table_name, 'price' AS column_name, 'not_null' AS test_name, 'error' AS severity, (SELECT count(*) FROM stg_orders WHERE price IS NULL) AS f
UNION ALL
SELECT 'stg_orders' AS table_name, 'total_amount' AS column_name, 'not_null' AS test_name, 'error' AS severity, (SELECT count(*) FROM stg_orders WHERE total_amount IS NULL) AS f
UNION ALL
SELECT 'stg_orders' AS table_name, 'customer_key' AS column_name, 'relationships' AS test_name, 'error' AS severity, (SELECT count(*) FROM stg_orders WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM stg_customers WHERE customer_key IS NOT NULL)) AS f
UNION ALL
SELECT 'stg_orders' AS table_name, 'delivery_status' AS column_name, 'accepted_values' AS test_name, 'warn' AS severity, (SELECT count(DISTINCT CAST(delivery_status AS VARCHAR)) FROM stg_orders WHERE delivery_status IS NOT NULL AND CAST(delivery_status AS VARCHAR) NOT IN ('On Time', 'Late')) AS f
UNION ALL
SELECT 'stg_products' AS table_name, 'product_key' AS column_name, 'unique' AS test_name, 'error' AS severity, (SELECT count(*) FROM (SELECT product_key FROM stg_products WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1)) AS f
UNION ALL
SELECT 'stg_products' AS table_name, 'product_key' AS column_name, 'not_null' AS test_name, 'error' AS severity, (SELECT count(*) FROM stg_products WHERE product_key IS NULL) AS f
UNION ALL
SELECT 'fct_customer_metrics' AS table_name, 'customer_key' AS column_name, 'unique' AS test_name, 'error' AS severity, (SELECT count(*) FROM (SELECT customer_key FROM q_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1)) AS f
UNION ALL
SELECT 'fct_customer_metrics' AS table_name, 'customer_key' AS column_name, 'not_null' AS test_name, 'error' AS severity, (SELECT count(*) FROM q_customers WHERE customer_key IS NULL) AS f
UNION ALL
SELECT 'fct_customer_metrics' AS table_name, 'total_orders' AS column_name, 'not_null' AS test_name, 'error' AS severity, (SELECT count(*) FROM q_customers WHERE total_orders IS NULL) AS f
UNION ALL
SELECT 'fct_customer_metrics' AS table_name, 'total_revenue' AS column_name, 'not_null' AS test_name, 'error' AS severity, (SELECT count(*) FROM q_customers WHERE total_revenue IS NULL) AS f
UNION ALL
SELECT 'fct_customer_metrics' AS table_name, 'total_revenue' AS column_name, 'expression' AS test_name, 'error' AS severity, (SELECT count(*) FROM q_customers WHERE NOT coalesce(total_revenue >= 0, TRUE)) AS f
UNION ALL
SELECT 'fct_customer_metrics' AS table_name, 'customer_segment' AS column_name, 'accepted_values' AS test_name, 'error' AS severity, (SELECT count(DISTINCT CAST(customer_segment AS VARCHAR)) FROM q_customers WHERE customer_segment IS NOT NULL AND CAST(customer_segment AS VARCHAR) NOT IN ('One-time', 'Occasional', 'Frequent')) AS f
UNION ALL
SELECT 'fct_product_performance' AS table_name, 'product_key' AS column_name, 'unique' AS test_name, 'error' AS severity, (SELECT count(*) FROM (SELECT product_key FROM q_products WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1)) AS f
UNION ALL
SELECT 'fct_product_performance' AS table_name, 'product_key' AS column_name, 'not_null' AS test_name, 'error' AS severity, (SELECT count(*) FROM q_products WHERE product_key IS NULL) AS f
UNION ALL
SELECT 'fct_product_performance' AS table_name, 'performance_category' AS column_name, 'accepted_values' AS test_name, 'error' AS severity, (SELECT count(DISTINCT CAST(performance_category AS VARCHAR)) FROM q_products WHERE performance_category IS NOT NULL AND CAST(performance_category AS VARCHAR) NOT IN ('Best Seller', 'Popular', 'Regular', 'Slow Moving', 'Never Sold')) AS f
UNION ALL
SELECT 'fct_monthly_revenue' AS table_name, 'month_date' AS column_name, 'unique' AS test_name, 'error' AS severity, (SELECT count(*) FROM (SELECT month_date FROM q_months WHERE month_date IS NOT NULL GROUP BY month_date HAVING count(*) > 1)) AS f
UNION ALL
SELECT 'fct_monthly_revenue' AS table_name, 'month_date' AS column_name, 'not_null' AS test_name, 'error' AS severity, (SELECT count(*) FROM q_months WHERE month_date IS NULL) AS f
UNION ALL
SELECT 'fct_monthly_revenue' AS table_name, 'total_revenue' AS column_name, 'not_null' AS test_name, 'error' AS severity, (SELECT count(*) FROM q_months WHERE total_revenue IS NULL) AS f
)
SELECT table_name, column_name, test_name, severity, f::BIGINT AS failures,
       CASE WHEN f = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM qs

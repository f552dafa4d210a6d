, firsts AS (SELECT customer_key, date_trunc('month', min(order_purchase_timestamp))::DATE AS cm FROM stg_orders GROUP BY customer_key),
active AS (SELECT DISTINCT customer_key, date_trunc('month', order_purchase_timestamp)::DATE AS m FROM stg_orders)
SELECT year(a.m)::INTEGER AS year, month(a.m)::INTEGER AS month,
       count(*) FILTER (WHERE a.m = f.cm)::BIGINT AS new_customers, count(*) FILTER (WHERE a.m <> f.cm)::BIGINT AS returning_customers
FROM active a JOIN firsts f ON a.customer_key = f.customer_key GROUP BY ALL

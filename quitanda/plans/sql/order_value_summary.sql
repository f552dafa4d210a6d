SELECT order_id, min(customer_key) AS customer_key, min(order_purchase_timestamp) AS order_purchase_timestamp,
       count(*)::BIGINT AS lines, sum(price)::DECIMAL(20,2) AS revenue, sum(freight_value)::DECIMAL(20,2) AS freight,
       sum(total_amount)::DECIMAL(21,2) AS total, count(DISTINCT product_key)::BIGINT AS distinct_products
FROM stg_orders GROUP BY order_id

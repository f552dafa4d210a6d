SELECT order_id, min(customer_key) AS customer_key, min(order_purchase_timestamp) AS order_purchase_timestamp,
       min(order_estimated_delivery_date) AS order_estimated_delivery_date,
       min(order_delivered_customer_date) AS order_delivered_customer_date,
       date_sub('day', min(order_estimated_delivery_date), min(order_delivered_customer_date))::BIGINT AS days_late,
       count(*)::BIGINT AS late_lines
FROM stg_orders WHERE delivery_status = 'Late' GROUP BY order_id

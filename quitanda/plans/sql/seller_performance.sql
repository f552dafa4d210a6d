SELECT seller_id, count(*)::BIGINT AS lines, count(DISTINCT order_id)::BIGINT AS orders,
       count(DISTINCT product_key)::BIGINT AS products, sum(price)::DECIMAL(20,2) AS revenue,
       sum(freight_value)::DECIMAL(20,2) AS freight,
       CASE WHEN (count(delivery_days)) > 0 THEN ((sign((sum(delivery_days)::HUGEINT)) * ((2 * abs(((sum(delivery_days)::HUGEINT)) * 10) + (count(delivery_days))) // (2 * (count(delivery_days))))) / 10)::DECIMAL(12,1) END AS avg_delivery_days,
       count(*) FILTER (WHERE delivery_status = 'On Time')::BIGINT AS on_time_lines,
       count(*) FILTER (WHERE delivery_status = 'Late')::BIGINT AS late_lines,
       min(order_purchase_timestamp) AS first_sale, max(order_purchase_timestamp) AS last_sale
FROM stg_orders GROUP BY seller_id

SELECT c.customer_id, s.day AS snapshot_date, count(DISTINCT o.order_id)::BIGINT AS orders,
       count(DISTINCT o.order_id) FILTER (WHERE o.delivery_status = 'Late')::BIGINT AS late_orders,
       sum(o.price)::DECIMAL(20,2) AS revenue,
       (epoch(s.day::TIMESTAMP - max(o.order_purchase_timestamp))::BIGINT // 86400)::BIGINT AS days_since_last_order,
       EXISTS (SELECT 1 FROM stg_orders n WHERE n.customer_key = o.customer_key AND n.order_purchase_timestamp >= s.day
               AND n.order_purchase_timestamp < s.day + INTERVAL 90 DAY) AS bought_again
FROM (SELECT unnest(generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2019-12-01', INTERVAL 1 MONTH))::DATE AS day) s
JOIN stg_orders o ON o.order_purchase_timestamp < s.day AND o.order_delivered_customer_date < s.day
JOIN stg_customers c ON c.customer_key = o.customer_key
WHERE s.day + INTERVAL 90 DAY <= (SELECT max(order_purchase_timestamp) FROM stg_orders)
GROUP BY c.customer_id, o.customer_key, s.day

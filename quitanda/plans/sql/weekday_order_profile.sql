SELECT d.day_of_week::INTEGER AS day_of_week, d.day_name, d.is_weekend, count(DISTINCT s.order_id)::BIGINT AS orders,
       count(*)::BIGINT AS lines, sum(s.price)::DECIMAL(20,2) AS revenue
FROM stg_orders s JOIN dim_date d ON s.order_date_key = d.date_key
GROUP BY d.day_of_week, d.day_name, d.is_weekend

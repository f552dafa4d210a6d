SELECT c.customer_state, d.year::INTEGER AS year, d.month::INTEGER AS month, count(DISTINCT s.order_id)::BIGINT AS orders,
       count(DISTINCT s.customer_key)::BIGINT AS customers, count(*)::BIGINT AS lines,
       sum(s.price)::DECIMAL(20,2) AS revenue, sum(s.total_amount)::DECIMAL(21,2) AS revenue_with_freight
FROM stg_orders s JOIN stg_customers c ON s.customer_key = c.customer_key JOIN dim_date d ON s.order_date_key = d.date_key
GROUP BY c.customer_state, d.year, d.month

, agg AS (SELECT customer_key, count(DISTINCT order_id) AS o, sum(price) AS r FROM stg_orders GROUP BY customer_key),
c AS (SELECT c.customer_id, c.customer_state, a.o::BIGINT AS total_orders, a.r::DECIMAL(20,2) AS total_revenue,
             CASE WHEN a.o = 1 THEN 'One-time' WHEN a.o BETWEEN 2 AND 3 THEN 'Occasional' ELSE 'Frequent' END AS customer_segment
      FROM stg_customers c JOIN agg a ON c.customer_key = a.customer_key)
SELECT (row_number() OVER (ORDER BY total_revenue DESC, customer_id))::INTEGER AS rank, customer_id, customer_state,
       total_orders, total_revenue, customer_segment
FROM c ORDER BY total_revenue DESC, customer_id LIMIT 10

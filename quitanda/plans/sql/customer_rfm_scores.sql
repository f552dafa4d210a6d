, b AS (SELECT c.customer_id, max(s.order_purchase_timestamp) AS latest, count(DISTINCT s.order_id) AS orders, sum(s.price)::DECIMAL(20,2) AS revenue
      FROM stg_orders s JOIN stg_customers c ON s.customer_key = c.customer_key GROUP BY c.customer_id),
r AS (SELECT *, date_diff('second', latest, (SELECT max(latest) FROM b)) // 86400 AS days, (SELECT count(*) FROM b) AS n FROM b)
SELECT customer_id, days AS recency_days, orders, revenue,
       (1 + 5 * (rank() OVER (ORDER BY days DESC) - 1) // n)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n)::INTEGER AS revenue_score
FROM r

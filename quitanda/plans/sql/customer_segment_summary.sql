, agg AS (SELECT customer_key, count(DISTINCT order_id) AS o, sum(price) AS r FROM stg_orders GROUP BY customer_key),
c AS (SELECT a.r, CASE WHEN a.o = 1 THEN 'One-time' WHEN a.o BETWEEN 2 AND 3 THEN 'Occasional' ELSE 'Frequent' END AS seg
      FROM stg_customers c JOIN agg a ON c.customer_key = a.customer_key),
g AS (SELECT seg, count(*) AS n, sum(r) AS rev FROM c GROUP BY seg),
t AS (SELECT sum(n) AS total FROM g)
SELECT seg AS customer_segment, n::BIGINT AS customers, rev::DECIMAL(22,2) AS revenue,
       CASE WHEN (n) > 0 THEN ((sign(((rev * 100)::HUGEINT)) * ((2 * abs(((rev * 100)::HUGEINT)) + (n)) // (2 * (n)))) / 100)::DECIMAL(12,2) END::DECIMAL(20,2) AS revenue_per_customer, CASE WHEN (total) > 0 THEN ((sign((n)) * ((2 * abs(((n))::HUGEINT * 10000) + (total)) // (2 * (total)))) / 100)::DECIMAL(10,2) END AS customer_share_pct
FROM g, t

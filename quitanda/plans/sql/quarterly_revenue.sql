, q AS (SELECT d.year, d.quarter, count(DISTINCT s.order_id) AS o, count(DISTINCT s.customer_key) AS c, sum(s.price) AS r
        FROM stg_orders s JOIN dim_date d ON s.order_date_key = d.date_key GROUP BY d.year, d.quarter),
w AS (SELECT *, lag(r) OVER (ORDER BY year, quarter) AS prev FROM q)
SELECT year::INTEGER AS year, quarter::INTEGER AS quarter, o::BIGINT AS orders, c::BIGINT AS customers,
       r::DECIMAL(20,2) AS revenue, prev::DECIMAL(20,2) AS prev_revenue, CASE WHEN (prev) <> 0 THEN ((sign(((r) - (prev)) * (prev)) * ((2 * abs((((r) - (prev)) * 100)::HUGEINT * 1000) + abs(((prev) * 100)::HUGEINT)) // (2 * abs(((prev) * 100)::HUGEINT)))) / 10)::DECIMAL(12,1) END AS growth_pct
FROM w

, m AS (SELECT s.seller_id, d.year, d.month, count(*) AS l, count(DISTINCT s.order_id) AS o, sum(s.price) AS r
        FROM stg_orders s JOIN dim_date d ON s.order_date_key = d.date_key GROUP BY s.seller_id, d.year, d.month),
w AS (SELECT *, lag(r) OVER (PARTITION BY seller_id ORDER BY year, month) AS prev FROM m)
SELECT seller_id, year::INTEGER AS year, month::INTEGER AS month, l::BIGINT AS lines, o::BIGINT AS orders,
       r::DECIMAL(20,2) AS revenue, prev::DECIMAL(20,2) AS prev_revenue, CASE WHEN (prev) <> 0 THEN ((sign(((r) - (prev)) * (prev)) * ((2 * abs((((r) - (prev)) * 100)::HUGEINT * 1000) + abs(((prev) * 100)::HUGEINT)) // (2 * abs(((prev) * 100)::HUGEINT)))) / 10)::DECIMAL(12,1) END AS growth_pct
FROM w

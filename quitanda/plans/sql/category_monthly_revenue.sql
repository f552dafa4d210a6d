, lines AS (SELECT s.order_id, s.price, p.product_category_clean, d.year, d.month
            FROM stg_orders s JOIN stg_products p ON s.product_key = p.product_key JOIN dim_date d ON s.order_date_key = d.date_key),
m AS (SELECT product_category_clean, year, month, count(DISTINCT order_id) AS o, count(*) AS l, sum(price) AS r FROM lines GROUP BY ALL),
w AS (SELECT *, lag(r) OVER (PARTITION BY product_category_clean ORDER BY year, month) AS prev FROM m)
SELECT product_category_clean, year::INTEGER AS year, month::INTEGER AS month, o::BIGINT AS orders, l::BIGINT AS lines,
       r::DECIMAL(20,2) AS revenue, prev::DECIMAL(20,2) AS prev_revenue, CASE WHEN (prev) <> 0 THEN ((sign(((r) - (prev)) * (prev)) * ((2 * abs((((r) - (prev)) * 100)::HUGEINT * 1000) + abs(((prev) * 100)::HUGEINT)) // (2 * abs(((prev) * 100)::HUGEINT)))) / 10)::DECIMAL(12,1) END AS growth_pct
FROM w

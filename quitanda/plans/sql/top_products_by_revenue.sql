, agg AS (SELECT product_key, count(DISTINCT order_id) AS t, sum(price) AS r FROM stg_orders GROUP BY product_key),
p AS (SELECT p.product_id, p.product_category_clean, coalesce(a.r, 0)::DECIMAL(20,2) AS total_revenue, coalesce(a.t, 0)::BIGINT AS times_ordered,
             CASE WHEN coalesce(a.t, 0) >= 100 THEN 'Best Seller' WHEN coalesce(a.t, 0) >= 50 THEN 'Popular'
                  WHEN coalesce(a.t, 0) >= 10 THEN 'Regular' WHEN coalesce(a.t, 0) > 0 THEN 'Slow Moving' ELSE 'Never Sold' END AS performance_category
      FROM stg_products p LEFT JOIN agg a ON p.product_key = a.product_key)
SELECT (row_number() OVER (ORDER BY total_revenue DESC, product_id))::INTEGER AS rank, product_id, product_category_clean,
       total_revenue, times_ordered, performance_category
FROM p ORDER BY total_revenue DESC, product_id LIMIT 10

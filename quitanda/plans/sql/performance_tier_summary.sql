, agg AS (SELECT product_key, count(DISTINCT order_id) AS t, sum(price) AS r FROM stg_orders GROUP BY product_key),
p AS (SELECT coalesce(a.r, 0) AS r,
             CASE WHEN coalesce(a.t, 0) >= 100 THEN 'Best Seller' WHEN coalesce(a.t, 0) >= 50 THEN 'Popular'
                  WHEN coalesce(a.t, 0) >= 10 THEN 'Regular' WHEN coalesce(a.t, 0) > 0 THEN 'Slow Moving' ELSE 'Never Sold' END AS tier
      FROM stg_products p LEFT JOIN agg a ON p.product_key = a.product_key),
g AS (SELECT tier, count(*) AS n, sum(r) AS rev FROM p GROUP BY tier),
t AS (SELECT sum(n) AS total FROM g)
SELECT tier AS performance_category, n::BIGINT AS products, rev::DECIMAL(22,2) AS revenue, CASE WHEN (total) > 0 THEN ((sign((n)) * ((2 * abs(((n))::HUGEINT * 10000) + (total)) // (2 * (total)))) / 100)::DECIMAL(10,2) END AS product_share_pct
FROM g, t

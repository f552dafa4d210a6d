, agg AS (SELECT product_key, count(DISTINCT order_id) AS t, sum(price) AS r FROM stg_orders GROUP BY product_key)
SELECT p.weight_category, p.size_category, count(*)::BIGINT AS products,
       count(*) FILTER (WHERE coalesce(a.t, 0) > 0)::BIGINT AS sold_products, sum(coalesce(a.r, 0))::DECIMAL(22,2) AS revenue
FROM stg_products p LEFT JOIN agg a ON p.product_key = a.product_key
GROUP BY p.weight_category, p.size_category

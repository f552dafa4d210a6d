, lines AS (SELECT s.order_id, s.price, p.product_category_clean FROM stg_orders s JOIN stg_products p ON s.product_key = p.product_key),
sales AS (SELECT product_category_clean, count(DISTINCT order_id) AS o, count(*) AS l, sum(price) AS r FROM lines GROUP BY 1),
cat AS (SELECT product_category_clean, count(*) AS products,
               count(*) FILTER (WHERE product_key IN (SELECT product_key FROM stg_orders)) AS sold
        FROM stg_products GROUP BY 1)
SELECT c.product_category_clean, c.products::BIGINT AS products, c.sold::BIGINT AS sold_products,
       coalesce(s.o, 0)::BIGINT AS orders, coalesce(s.l, 0)::BIGINT AS lines, coalesce(s.r, 0)::DECIMAL(20,2) AS revenue
FROM cat c LEFT JOIN sales s ON c.product_category_clean = s.product_category_clean

, l AS (SELECT s.*, c.customer_state, p.product_category_clean, date_trunc('month', s.order_purchase_timestamp)::DATE AS month
      FROM stg_orders s JOIN stg_customers c ON s.customer_key = c.customer_key JOIN stg_products p ON s.product_key = p.product_key)
SELECT month, customer_state, product_category_clean, count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT customer_key)::BIGINT AS customers,
       count(*)::BIGINT AS lines, sum(price)::DECIMAL(20,2) AS revenue, sum(freight_value)::DECIMAL(20,2) AS freight
FROM l GROUP BY CUBE (month, customer_state, product_category_clean)

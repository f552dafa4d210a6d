, g AS (SELECT p.product_category_clean, count(*) AS l, sum(s.price) AS r, sum(s.freight_value) AS f
        FROM stg_orders s JOIN stg_products p ON s.product_key = p.product_key GROUP BY p.product_category_clean)
SELECT product_category_clean, l::BIGINT AS lines, r::DECIMAL(20,2) AS revenue, f::DECIMAL(20,2) AS freight,
       CASE WHEN (r) <> 0 THEN ((sign((f) * (r)) * ((2 * abs(((f) * 100)::HUGEINT * 10000) + abs(((r) * 100)::HUGEINT)) // (2 * abs(((r) * 100)::HUGEINT)))) / 100)::DECIMAL(12,2) END AS freight_share_pct
FROM g

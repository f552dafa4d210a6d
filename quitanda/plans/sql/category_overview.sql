, g AS (SELECT product_category_name, count(*) AS n,
               sum(product_name_lenght)::HUGEINT AS sl, count(product_name_lenght) AS cl,
               sum(product_weight_g)::HUGEINT AS sw, count(product_weight_g) AS cw
        FROM dim_products WHERE product_category_name IS NOT NULL GROUP BY product_category_name)
SELECT (row_number() OVER (ORDER BY n DESC, product_category_name))::INTEGER AS rank, product_category_name,
       n::BIGINT AS product_count, CASE WHEN (cl) > 0 THEN ((sign((sl)) * ((2 * abs(((sl)) * 10) + (cl)) // (2 * (cl)))) / 10)::DECIMAL(12,1) END::DECIMAL(10,1) AS avg_name_length, CASE WHEN (cw) > 0 THEN (sign((sw)) * ((2 * abs((sw)) + (cw)) // (2 * (cw))))::DECIMAL(12,0) END AS avg_weight_grams
FROM g ORDER BY n DESC, product_category_name LIMIT 10

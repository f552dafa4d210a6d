, g AS (SELECT p.product_category_clean, count(*) AS lines,
               count(*) FILTER (WHERE s.delivery_status = 'On Time') AS ot,
               count(*) FILTER (WHERE s.delivery_status = 'Late') AS lt,
               sum(s.delivery_days)::HUGEINT AS ds, count(s.delivery_days) AS dn
        FROM stg_orders s JOIN stg_products p ON s.product_key = p.product_key GROUP BY p.product_category_clean)
SELECT product_category_clean, lines::BIGINT AS lines, ot::BIGINT AS on_time_lines, lt::BIGINT AS late_lines,
       CASE WHEN (dn) > 0 THEN ((sign((ds)) * ((2 * abs(((ds)) * 10) + (dn)) // (2 * (dn)))) / 10)::DECIMAL(12,1) END AS avg_delivery_days, CASE WHEN (ot + lt) > 0 THEN ((sign((ot)) * ((2 * abs(((ot))::HUGEINT * 1000) + (ot + lt)) // (2 * (ot + lt)))) / 10)::DECIMAL(12,1) END AS on_time_share_pct
FROM g

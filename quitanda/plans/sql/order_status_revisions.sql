SELECT o.order_id, o.order_status AS loaded_status, l.latest_status,
       coalesce(f.lines, 0)::BIGINT AS lines, coalesce(f.revenue, 0)::DECIMAL(20,2) AS revenue
FROM clean_orders_pos o
JOIN (SELECT order_id, regexp_replace(lower(order_status), '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS latest_status
      FROM od_m WHERE NOT od_m3 QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pos DESC) = 1) l USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS lines, sum(price) AS revenue FROM fact_orders GROUP BY order_id) f USING (order_id)
WHERE o.order_status IS DISTINCT FROM l.latest_status

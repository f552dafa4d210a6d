SELECT seller_id, count(*)::BIGINT AS lines, count(*) FILTER (WHERE handed > due)::BIGINT AS late_handovers,
       count(*) FILTER (WHERE late AND handed > due)::BIGINT AS late_by_seller,
       count(*) FILTER (WHERE late AND handed <= due)::BIGINT AS late_by_carrier,
       count(*) FILTER (WHERE late AND (handed IS NULL OR due IS NULL))::BIGINT AS late_unexplained
FROM (
  SELECT s.seller_id, s.delivery_status = 'Late' AS late, s.order_delivered_carrier_date AS handed,
         CASE WHEN regexp_full_match(i.shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(i.shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS due
  FROM stg_orders s
  JOIN (SELECT pos, row_number() OVER (ORDER BY pos) AS order_key FROM resolved_lines
        WHERE customer_key IS NOT NULL AND product_key IS NOT NULL AND order_date_key IS NOT NULL) k USING (order_key)
  JOIN clean_items_pos i USING (pos)
)
GROUP BY seller_id

SELECT delivery_days, count(*)::BIGINT AS lines, count(DISTINCT order_id)::BIGINT AS orders FROM stg_orders GROUP BY delivery_days

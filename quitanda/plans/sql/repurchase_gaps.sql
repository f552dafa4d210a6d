, o AS (SELECT customer_key, order_id, min(order_purchase_timestamp) AS ts FROM stg_orders GROUP BY customer_key, order_id),
w AS (SELECT customer_key, order_id, ts, row_number() OVER (PARTITION BY customer_key ORDER BY ts, order_id) AS seq,
             lag(order_id) OVER (PARTITION BY customer_key ORDER BY ts, order_id) AS prev_id,
             lag(ts) OVER (PARTITION BY customer_key ORDER BY ts, order_id) AS prev_ts
      FROM o)
SELECT customer_key, order_id, seq::BIGINT AS order_seq, prev_id AS prev_order_id, date_sub('day', prev_ts, ts)::BIGINT AS gap_days
FROM w WHERE seq > 1

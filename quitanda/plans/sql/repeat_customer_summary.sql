, c AS (SELECT customer_id, count(*) AS n FROM raw_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT count(*)::BIGINT AS distinct_customers, count(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_customers, max(n)::BIGINT AS max_orders FROM c

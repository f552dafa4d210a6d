, g AS (SELECT customer_state, count(*) AS n FROM dim_customers GROUP BY customer_state),
t AS (SELECT sum(n) AS total FROM g)
SELECT (row_number() OVER (ORDER BY n DESC, customer_state ASC NULLS LAST))::INTEGER AS rank, customer_state,
       n::BIGINT AS customer_count, CASE WHEN (total) > 0 THEN ((sign((n)) * ((2 * abs(((n))::HUGEINT * 10000) + (total)) // (2 * (total)))) / 100)::DECIMAL(10,2) END AS percentage
FROM g, t ORDER BY n DESC, customer_state ASC NULLS LAST LIMIT 10

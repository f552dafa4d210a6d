, g AS (SELECT customer_city, customer_state, count(*) AS n FROM dim_customers GROUP BY ALL),
t AS (SELECT sum(n) AS total FROM g)
SELECT (row_number() OVER (ORDER BY n DESC, customer_city ASC NULLS LAST, customer_state ASC NULLS LAST))::INTEGER AS rank,
       customer_city, customer_state, n::BIGINT AS customer_count, CASE WHEN (total) > 0 THEN ((sign((n)) * ((2 * abs(((n))::HUGEINT * 10000) + (total)) // (2 * (total)))) / 100)::DECIMAL(10,2) END AS pct_of_total
FROM g, t ORDER BY n DESC, customer_city ASC NULLS LAST, customer_state ASC NULLS LAST LIMIT 15

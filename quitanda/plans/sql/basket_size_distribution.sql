, o AS (SELECT order_id, count(*) AS l FROM stg_orders GROUP BY order_id),
g AS (SELECT l, count(*) AS n FROM o GROUP BY l),
t AS (SELECT sum(n) AS total FROM g)
SELECT l::BIGINT AS lines_per_order, n::BIGINT AS orders, CASE WHEN (total) > 0 THEN ((sign((n)) * ((2 * abs(((n))::HUGEINT * 10000) + (total)) // (2 * (total)))) / 100)::DECIMAL(10,2) END AS share_pct FROM g, t

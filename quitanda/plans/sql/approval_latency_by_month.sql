, o AS (SELECT d.year, d.month, s.order_id, min(s.approval_hours) AS h
        FROM stg_orders s JOIN dim_date d ON s.order_date_key = d.date_key GROUP BY ALL)
SELECT year::INTEGER AS year, month::INTEGER AS month, count(*)::BIGINT AS orders,
       CASE WHEN (count(h)) > 0 THEN ((sign((sum(h * 100)::HUGEINT)) * ((2 * abs((sum(h * 100)::HUGEINT)) + (count(h))) // (2 * (count(h))))) / 100)::DECIMAL(12,2) END AS avg_approval_hours, max(h)::DECIMAL(12,2) AS max_approval_hours,
       count(*) FILTER (WHERE h IS NULL)::BIGINT AS orders_without_approval
FROM o GROUP BY year, month

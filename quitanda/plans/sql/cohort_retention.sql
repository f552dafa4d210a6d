, firsts AS (SELECT customer_key, date_trunc('month', min(order_purchase_timestamp))::DATE AS cohort_month FROM stg_orders GROUP BY customer_key),
active AS (SELECT DISTINCT customer_key, date_trunc('month', order_purchase_timestamp)::DATE AS m FROM stg_orders),
g AS (SELECT f.cohort_month, ((year(a.m) - year(f.cohort_month)) * 12 + month(a.m) - month(f.cohort_month)) AS ms, count(*) AS n
      FROM active a JOIN firsts f ON a.customer_key = f.customer_key GROUP BY ALL),
w AS (SELECT *, max(CASE WHEN ms = 0 THEN n END) OVER (PARTITION BY cohort_month) AS size FROM g)
SELECT cohort_month, ms::INTEGER AS months_since, n::BIGINT AS customers, size::BIGINT AS cohort_size, CASE WHEN (size) > 0 THEN ((sign((n)) * ((2 * abs(((n))::HUGEINT * 10000) + (size)) // (2 * (size)))) / 100)::DECIMAL(10,2) END AS retention_pct
FROM w

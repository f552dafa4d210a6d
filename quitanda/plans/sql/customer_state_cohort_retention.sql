, firsts AS (SELECT s.customer_key, c.customer_state, date_trunc('month', min(s.order_purchase_timestamp))::DATE AS cohort_month
           FROM stg_orders s JOIN stg_customers c ON s.customer_key = c.customer_key GROUP BY ALL),
active AS (SELECT DISTINCT customer_key, date_trunc('month', order_purchase_timestamp)::DATE AS m FROM stg_orders),
g AS (SELECT customer_state, cohort_month, datediff('month', cohort_month, m) AS since, count(*) AS n FROM active JOIN firsts USING (customer_key) GROUP BY ALL),
w AS (SELECT *, max(CASE WHEN since = 0 THEN n END) OVER (PARTITION BY customer_state, cohort_month) AS size FROM g)
SELECT customer_state, cohort_month, since::INTEGER AS months_since, n::BIGINT AS customers, size::BIGINT AS cohort_size,
       (((2 * n::HUGEINT * 10000 + size) // (2 * size)) / 100)::DECIMAL(10,2) AS retention_pct
FROM w

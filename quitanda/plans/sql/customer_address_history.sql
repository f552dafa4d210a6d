, t AS (SELECT customer_id, pos, customer_zip_code_prefix AS zip, lower(trim(customer_city, E' \t\n\r')) AS city, lower(trim(customer_state, E' \t\n\r')) AS state FROM cu_f),
c AS (SELECT *, lag((zip, city, state)) OVER w IS DISTINCT FROM (zip, city, state) AS starts FROM t WINDOW w AS (PARTITION BY customer_id ORDER BY pos)),
v AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY pos) AS version, count(*) OVER (PARTITION BY customer_id) AS versions FROM c WHERE starts)
SELECT customer_id, version::INTEGER AS version, zip AS customer_zip_code_prefix, city AS customer_city, state AS customer_state, version = versions AS is_current FROM v

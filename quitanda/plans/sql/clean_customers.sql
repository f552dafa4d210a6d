SELECT customer_id, customer_zip_code_prefix, customer_city, customer_state FROM clean_customers_pos

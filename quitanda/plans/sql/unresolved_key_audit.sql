SELECT count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE missing_customer)::BIGINT AS missing_customer_key,
       count(*) FILTER (WHERE missing_product)::BIGINT AS missing_product_key,
       count(*) FILTER (WHERE missing_date)::BIGINT AS missing_date_key,
       count(*) FILTER (WHERE missing_customer OR missing_product OR missing_date)::BIGINT AS dropped_lines
FROM resolved_lines

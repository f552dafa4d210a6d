SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, missing_customer, missing_product, missing_date
FROM resolved_lines WHERE missing_customer OR missing_product OR missing_date

SELECT f.order_key, f.order_id, p.product_id, f.seller_id, f.price, (u.both_middle * 0.5)::DECIMAL(11,3) AS usual_price
FROM fact_orders f
JOIN (SELECT product_key, prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1] AS both_middle
      FROM (SELECT product_key, list_sort(list(price)) AS prices FROM fact_orders GROUP BY product_key)
      WHERE len(prices) >= 3) u USING (product_key)
JOIN dim_products p USING (product_key)
WHERE f.price > 5 * u.both_middle OR 20 * f.price < u.both_middle

SELECT user_id, count(*) AS order_count, sum(quantity)::BIGINT AS units,
       min(received_at) AS first_order_at, max(received_at) AS last_order_at,
       last(product_id ORDER BY received_at, request_id) AS last_product_id
FROM {{ shop_orders }}
GROUP BY user_id

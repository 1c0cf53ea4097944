SELECT request_id, user_id, product_id, quantity, received_at
FROM {{ shop_orders }}
WINDOW alike AS (PARTITION BY user_id, product_id, quantity ORDER BY received_at, request_id)
QUALIFY coalesce(received_at > lag(received_at) OVER alike + INTERVAL 10 SECONDS, true)

SELECT order_day,
       row_number() OVER (PARTITION BY order_day ORDER BY units DESC, product_id)::INTEGER AS place,
       product_id, units, buyers
FROM (SELECT (received_at AT TIME ZONE 'UTC')::DATE AS order_day, product_id,
             sum(quantity)::BIGINT AS units, count(DISTINCT user_id) AS buyers
      FROM {{ shop_orders }}
      GROUP BY ALL)
QUALIFY place <= 10

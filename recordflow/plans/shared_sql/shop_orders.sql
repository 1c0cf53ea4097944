-- The distinct requests that order a positive quantity of a product for a user.
SELECT request_id, received_at, document ->> 'productId' AS product_id,
       document ->> 'userId' AS user_id, try_cast(document ->> 'quantity' AS BIGINT) AS quantity
FROM (SELECT *, {{ strict_json body_text }} AS document FROM (SELECT DISTINCT * FROM order_requests))
WHERE json_type(document, 'productId') = 'VARCHAR' AND json_type(document, 'userId') = 'VARCHAR'
  AND json_type(document, 'quantity') = 'UBIGINT' AND quantity BETWEEN 1 AND 2147483647

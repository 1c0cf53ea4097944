WITH latest AS (
    FROM {{ catalog_entries }}
    QUALIFY 1 = row_number() OVER (PARTITION BY service_name, id
                                   ORDER BY fetched_at DESC, page_id DESC, place DESC)
), ordered AS (
    SELECT partition_id, record_offset, document ->> 'productId' AS product_id,
           document ->> 'userId' AS user_id,
           CASE WHEN json_type(document, 'quantity') IN ('UBIGINT', 'BIGINT')
                THEN try_cast(document ->> 'quantity' AS BIGINT) END AS quantity
    FROM {{ parsed_records }}
    WHERE topic = 'orders' AND json_type(document, 'productId') = 'VARCHAR'
      AND json_type(document, 'userId') = 'VARCHAR'
)
SELECT ordered.*, product.name AS product_name, buyer.name AS user_name, product.price_cents,
       try(quantity * product.price_cents) AS amount_cents
FROM ordered
LEFT JOIN latest AS product ON product.service_name = 'products' AND product.id = product_id
LEFT JOIN latest AS buyer ON buyer.service_name = 'users' AND buyer.id = user_id

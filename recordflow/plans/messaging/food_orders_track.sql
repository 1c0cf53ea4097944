SELECT partition_id, record_offset,
       CASE WHEN record_value IS NULL THEN 'no_value'
            WHEN value_text IS NULL THEN 'bad_utf8'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(document, 'order_id') NOT IN ('VARCHAR', 'NULL')
              OR json_type(document, 'user') NOT IN ('VARCHAR', 'NULL')
              OR json_type(document, 'item') NOT IN ('VARCHAR', 'NULL')
              OR json_type(document, 'quantity') NOT IN ('UBIGINT', 'BIGINT', 'NULL')
              OR try_cast(document ->> 'quantity' AS HUGEINT) > 9223372036854775807 THEN 'bad_field'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN document ->> 'order_id' END AS order_id,
       CASE WHEN status = 'ok' THEN document ->> 'user' END AS user_name,
       CASE WHEN status = 'ok' THEN document ->> 'item' END AS item_name,
       CASE WHEN status = 'ok' THEN try_cast(document ->> 'quantity' AS BIGINT) END AS quantity
FROM {{ parsed_records }}
WHERE topic = 'orders'

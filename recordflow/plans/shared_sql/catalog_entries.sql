-- The objects with a string id in all catalog pages that are JSON arrays.
SELECT service_name, fetched_at, page_id, place, entry ->> 'id' AS id,
       CASE WHEN json_type(entry, 'name') = 'VARCHAR' THEN entry ->> 'name' END AS name,
       json_type(entry, 'price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AS has_price,
       CASE WHEN has_price
            THEN try_cast(try_cast(entry ->> 'price' AS DECIMAL(30, 2)) * 100 AS BIGINT)
       END AS price_cents
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
      FROM (SELECT * EXCLUDE (body_text), json_extract({{ strict_json body_text }}, '$[*]') AS entries
            FROM catalog_pages))
WHERE json_type(entry, 'id') = 'VARCHAR'

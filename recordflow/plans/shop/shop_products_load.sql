SELECT id AS product_id, name AS product_name, price_cents, fetched_at
FROM {{ catalog_entries }}
WHERE service_name = 'products'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1

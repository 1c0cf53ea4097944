WITH quotes AS (
    SELECT id, fetched_at, last(price_cents ORDER BY page_id, place) AS price_cents
    FROM {{ catalog_entries }}
    WHERE service_name = 'products' AND has_price
    GROUP BY id, fetched_at
), changes AS (
    FROM quotes
    QUALIFY [price_cents] IS DISTINCT FROM lag([price_cents]) OVER (PARTITION BY id ORDER BY fetched_at)
)
SELECT id AS product_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS valid_to, price_cents
FROM changes

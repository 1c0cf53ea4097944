WITH quotes AS (
    SELECT id, fetched_at, last(price_cents ORDER BY page_id, place) AS price_cents
    FROM {{ catalog_entries }}
    WHERE service_name = 'products' AND has_price
    GROUP BY id, fetched_at
)
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS order_day, product_id, count(*) AS order_count,
       sum(quantity)::BIGINT AS units, count(*) FILTER (price_cents IS NULL) AS unpriced_orders,
       try_cast(coalesce(sum(quantity::HUGEINT * price_cents), 0) AS BIGINT) AS revenue_cents
FROM {{ shop_orders }} ASOF LEFT JOIN quotes ON product_id = id AND received_at >= fetched_at
GROUP BY ALL

SELECT id AS user_id, last(name ORDER BY fetched_at, page_id, place) AS user_name,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM {{ catalog_entries }}
WHERE service_name = 'users'
GROUP BY id

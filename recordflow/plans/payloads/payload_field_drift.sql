WITH objects AS (
    SELECT topic, appended_at, document, count(*) OVER (PARTITION BY topic) AS topic_objects
    FROM {{ parsed_records }}
    WHERE json_type(document) = 'OBJECT'
)
SELECT topic, node.key AS member_name,
       CASE WHEN node.type = 'VARCHAR' THEN 'string'
            WHEN node.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(node.type) END AS kind,
       count(*) AS records, count(*) / max(topic_objects) AS record_share,
       min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM objects, json_each(document) AS node
GROUP BY ALL

WITH RECURSIVE nodes AS (
    SELECT partition_id, record_offset, node.*
    FROM (FROM {{ parsed_records }} WHERE topic = 'orders'), json_tree(document) AS node
), located AS (
    SELECT *, '' AS pointer FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT nodes.*, pointer || '/' || replace(replace(nodes.key, '~', '~0'), '/', '~1')
    FROM nodes JOIN located
      ON (nodes.partition_id, nodes.record_offset, nodes.parent)
       = (located.partition_id, located.record_offset, located.id)
)
SELECT partition_id, record_offset, pointer,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS kind,
       CASE WHEN kind IN ('string', 'boolean') THEN value ->> '$' END AS text_value,
       CASE WHEN kind = 'number' THEN try_cast(value ->> '$' AS DOUBLE) END AS number_value
FROM located
WHERE type NOT IN ('OBJECT', 'ARRAY') OR value::VARCHAR IN ('{}', '[]')

WITH ends AS (
    SELECT partition_id, max(record_offset) + 1 AS end_offset,
           row_number() OVER (ORDER BY partition_id) - 1 AS slot
    FROM topic_records
    WHERE topic = 'purchases'
    GROUP BY partition_id
), routed AS (
    SELECT draft_id, coalesce({{ crc32 user_key }}, draft_id % slots + slots) % slots AS slot
    FROM (SELECT *, encode(user_name) AS user_key, (SELECT greatest(count(*), 1) FROM ends) AS slots
          FROM order_drafts)
)
SELECT draft_id, coalesce(partition_id, 0) AS partition_id,
       coalesce(end_offset, 0) + row_number() OVER (PARTITION BY slot ORDER BY draft_id) - 1
           AS record_offset
FROM routed LEFT JOIN ends USING (slot)

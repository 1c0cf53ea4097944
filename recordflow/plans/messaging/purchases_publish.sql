WITH routed AS (
    SELECT *, coalesce({{ crc32 user_key }}, draft_id % 3 + 3) % 3 AS partition_id,
           coalesce(user_name, '') AS shown_key, coalesce(item_name, '') AS shown_value
    FROM (SELECT *, encode(user_name) AS user_key FROM order_drafts)
)
SELECT draft_id, partition_id,
       row_number() OVER (PARTITION BY partition_id ORDER BY draft_id) - 1 AS record_offset,
       user_name AS key_text, item_name AS value_text, placed_at AS record_ts,
       'Produced event to topic purchases: key = ' || repeat(' ', 12 - strlen(shown_key)) || shown_key
       || ' value = ' || repeat(' ', 12 - strlen(shown_value)) || shown_value AS line
FROM routed

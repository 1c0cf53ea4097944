SELECT coalesce({{ crc32 user_key }}, event_id % 3 + 3) % 3 AS partition_id,
       count(*) AS records, 0::BIGINT AS first_offset, count(*) AS next_offset,
       count(DISTINCT user_id) AS distinct_keys,
       coalesce(sum(try_cast(value::VARCHAR AS DECIMAL(30, 2)) * 100), 0)::BIGINT AS cents
FROM (SELECT *, encode(user_id::VARCHAR) AS user_key FROM events WHERE event_type = 'purchase')
GROUP BY 1

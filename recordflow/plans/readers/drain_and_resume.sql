SELECT topic, partition_id, count(*) AS records, min(record_offset) AS first_offset,
       max(record_offset) + 1 AS next_offset,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM topic_records
GROUP BY topic, partition_id

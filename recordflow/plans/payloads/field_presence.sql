SELECT topic, partition_id, record_offset,
       record_key IS NOT NULL AS has_key, coalesce(octet_length(record_key), 0) > 0 AS key_filled,
       record_value IS NOT NULL AS has_value,
       coalesce(octet_length(record_value), 0) > 0 AS value_filled
FROM topic_records

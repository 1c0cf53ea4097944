SELECT topic, partition_id, record_offset, record_ts, appended_at, producer_id, producer_seq,
       hex(record_key) AS key_hex, hex(record_value) AS value_hex
FROM topic_records
QUALIFY record_key IS NULL
     OR record_offset = max(record_offset) OVER (PARTITION BY topic, partition_id, record_key)
        AND (record_value IS NOT NULL OR appended_at >= max(appended_at) OVER () - INTERVAL 24 HOUR)

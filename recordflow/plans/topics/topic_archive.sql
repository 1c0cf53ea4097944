SELECT topic, partition_id, record_offset, record_ts, appended_at, producer_id, producer_seq,
       hex(record_key) AS key_hex, hex(record_value) AS value_hex
FROM topic_records

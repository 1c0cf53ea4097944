SELECT topic, partition_id, record_offset, record_ts,
       hex(record_key) AS key_hex, hex(record_value) AS value_hex
FROM topic_records
WHERE topic IN ('purchases', 'depot.notes', 'probe-frames', 'retired-feed')

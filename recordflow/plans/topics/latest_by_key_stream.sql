SELECT hex(record_key) AS key_hex, hex(record_value) AS value_hex,
       partition_id, record_offset, appended_at
FROM topic_records
WHERE topic = 'purchases' AND record_key IS NOT NULL
QUALIFY record_value IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY record_key ORDER BY appended_at DESC, partition_id DESC, record_offset DESC)

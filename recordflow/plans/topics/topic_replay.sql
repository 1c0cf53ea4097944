SELECT topic, partition_id, record_offset, record_ts,
       {{ lenient_text record_key }} AS key_text, {{ lenient_text record_value }} AS value_text
FROM topic_records
WHERE topic = 'orders'

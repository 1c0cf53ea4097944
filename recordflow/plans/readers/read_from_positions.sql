SELECT group_id, topic, partition_id, record_offset,
       hex(record_key) AS key_hex, hex(record_value) AS value_hex
FROM topic_records JOIN {{ saved_positions }} USING (topic, partition_id)
WHERE record_offset >= saved_offset

SELECT group_id, topic, partition_id, record_offset,
       row_number() OVER (PARTITION BY group_id, partition_id ORDER BY record_offset) - 1
           AS batch_index,
       hex(record_value) AS value_hex
FROM subscriptions JOIN topic_records USING (topic)
LEFT JOIN {{ saved_positions }} USING (group_id, topic, partition_id)
WHERE record_offset >= coalesce(saved_offset, record_offset)
QUALIFY batch_index < 100

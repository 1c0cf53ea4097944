WITH pending AS (
    SELECT *, row_number() OVER (ORDER BY record_offset, partition_id) - 1 AS ordinal
    FROM topic_records
    LEFT JOIN (FROM {{ saved_positions }} WHERE group_id = 'line-printer') USING (topic, partition_id)
    WHERE topic = 'test-topic' AND record_offset >= coalesce(saved_offset, record_offset)
)
SELECT partition_id, record_offset, ordinal,
       concat_ws(chr(10), 'Received message #' || ordinal, '  Topic: test-topic',
                 '  Partition: ' || partition_id, '  Offset: ' || record_offset,
                 '  Key: ' || {{ lenient_text record_key }},
                 '  Payload: ' || {{ lenient_text record_value }}) AS block
FROM pending

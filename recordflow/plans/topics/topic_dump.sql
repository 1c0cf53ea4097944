SELECT topic, partition_id, record_offset,
       concat_ws(chr(10), 'Received message #' || ordinal, '  Topic: ' || topic,
                 '  Partition: ' || partition_id, '  Offset: ' || record_offset,
                 '  Timestamp: ' || floor(epoch_us(record_ts) / 1000)::BIGINT,
                 '  Key: ' || nullif({{ lenient_text record_key }}, ''),
                 '  Payload: ' || nullif({{ lenient_text record_value }}, '')) AS block
FROM (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY record_offset, partition_id) - 1
                    AS ordinal
      FROM topic_records)

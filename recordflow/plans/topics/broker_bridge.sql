-- The dry run, without a broker.
SELECT topic, partition_id, NULL::BIGINT AS record_offset, record_ts, producer_id, producer_seq,
       hex(record_key) AS key_hex, hex(record_value) AS value_hex, false AS sent
FROM topic_records

SELECT topic, partition_id, record_offset, producer_id, producer_seq, hex(record_value) AS value_hex,
       if(unnamed, 1, count(*) OVER send) AS copies
FROM (SELECT *, producer_id IS NULL OR producer_seq IS NULL AS unnamed FROM topic_records)
WINDOW send AS (PARTITION BY topic, producer_id, producer_seq)
QUALIFY unnamed OR row_number() OVER (send ORDER BY appended_at, partition_id, record_offset) = 1

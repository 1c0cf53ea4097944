SELECT topic, partition_id, record_offset, producer_id, producer_seq, appended_at
FROM topic_records
WINDOW send AS (PARTITION BY topic, producer_id, producer_seq
                ORDER BY appended_at, partition_id, record_offset)
QUALIFY producer_id IS NULL OR producer_seq IS NULL
     OR coalesce(appended_at > lag(appended_at) OVER send + INTERVAL 10 MINUTES, true)

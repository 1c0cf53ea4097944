WITH joining AS (SELECT max(appended_at) - INTERVAL 48 HOUR AS moment FROM topic_records),
saved AS (
    SELECT group_id, topic, partition_id, arg_max(next_offset, commit_id) AS saved_offset
    FROM offset_commits WHERE committed_at < (FROM joining) GROUP BY ALL
), ends AS (
    SELECT topic, partition_id, max(record_offset) AS last_offset
    FROM topic_records WHERE appended_at < (FROM joining) GROUP BY ALL
)
SELECT group_id, topic, partition_id, record_offset,
       if(saved_offset IS NULL, coalesce(reset_policy, 'latest'), 'saved') AS basis,
       hex(record_value) AS value_hex
FROM subscriptions JOIN topic_records USING (topic)
LEFT JOIN saved USING (group_id, topic, partition_id)
LEFT JOIN ends USING (topic, partition_id)
WHERE CASE WHEN saved_offset IS NOT NULL THEN record_offset >= saved_offset
           WHEN basis = 'latest' THEN coalesce(record_offset > last_offset, true)
           ELSE basis = 'earliest' END

WITH received AS {{ deliveries }}, ranges AS (
    SELECT group_id, topic, partition_id, count(*) AS deliveries, min(record_offset) AS first_offset,
           max(record_offset) AS last_offset, count(*) - count(DISTINCT record_offset) AS redelivered
    FROM received
    GROUP BY ALL
), jumped AS (
    SELECT group_id, topic, partition_id, count(*) AS skipped
    FROM ranges JOIN topic_records USING (topic, partition_id)
    ANTI JOIN received USING (group_id, topic, partition_id, record_offset)
    WHERE record_offset BETWEEN first_offset AND last_offset
    GROUP BY ALL
)
SELECT ranges.*, coalesce(skipped, 0) AS skipped
FROM ranges LEFT JOIN jumped USING (group_id, topic, partition_id)

WITH processed AS (
    SELECT group_id, topic, partition_id, max(record_offset) + 1 AS reached
    FROM {{ deliveries }}
    GROUP BY ALL
), resets (group_id, topic, partition_id, target) AS (VALUES ('line-printer', 'test-topic', 0, 100))
SELECT group_id, topic, partition_id, saved_offset,
       coalesce(target, greatest(reached, saved_offset)) AS next_offset,
       CASE WHEN target IS NOT NULL THEN 'explicit'
            WHEN saved_offset IS NULL OR reached > saved_offset THEN 'processed'
            ELSE 'kept' END AS basis
FROM {{ saved_positions }}
FULL JOIN processed USING (group_id, topic, partition_id)
FULL JOIN resets USING (group_id, topic, partition_id)

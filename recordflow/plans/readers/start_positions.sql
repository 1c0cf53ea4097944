WITH ranges AS (
    SELECT topic, partition_id, min(record_offset) AS earliest, max(record_offset) + 1 AS latest
    FROM topic_records
    GROUP BY ALL
), decided AS (
    SELECT *, CASE WHEN saved_offset IS NOT NULL THEN 'saved'
                   WHEN reset_policy = 'earliest' THEN 'earliest'
                   WHEN reset_policy = 'latest' OR reset_policy IS NULL THEN 'latest'
                   ELSE 'error' END AS basis
    FROM subscriptions JOIN ranges USING (topic)
    LEFT JOIN {{ saved_positions }} USING (group_id, topic, partition_id)
)
SELECT group_id, topic, partition_id,
       CASE basis WHEN 'saved' THEN saved_offset WHEN 'earliest' THEN earliest
                  WHEN 'latest' THEN latest END AS start_offset, basis
FROM decided

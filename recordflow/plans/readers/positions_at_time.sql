WITH log_days AS (
    SELECT list(DISTINCT (appended_at AT TIME ZONE 'UTC')::DATE) FROM topic_records
), starts AS (
    SELECT topic, partition_id, from_day,
           coalesce(min(record_offset) FILTER (record_ts AT TIME ZONE 'UTC' >= from_day),
                    max(record_offset) + 1) AS start_offset
    FROM (SELECT *, unnest((FROM log_days)) AS from_day FROM topic_records)
    GROUP BY ALL
)
SELECT starts.*, count(*) FILTER (record_offset >= start_offset) AS replay_records
FROM starts JOIN topic_records USING (topic, partition_id)
GROUP BY ALL

WITH hours AS (
    SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, appended_at) + INTERVAL 1 HOUR AS hour_end
    FROM topic_records
), positions AS (
    SELECT group_id, topic, partition_id, hour_end, arg_max(next_offset, commit_id) AS next_offset
    FROM offset_commits JOIN hours ON committed_at < hour_end
    GROUP BY ALL
), ends AS (
    SELECT topic, partition_id, hour_end, max(record_offset) + 1 AS end_offset
    FROM topic_records JOIN hours ON appended_at < hour_end
    GROUP BY ALL
)
SELECT group_id, topic, hour_end, count(*) AS partition_count,
       sum(greatest(end_offset - next_offset, 0))::BIGINT AS total_lag,
       max(greatest(end_offset - next_offset, 0)) AS max_lag
FROM positions LEFT JOIN ends USING (topic, partition_id, hour_end)
GROUP BY ALL

WITH rewinds AS (
    SELECT commit_id, group_id, topic, partition_id, committed_at,
           lag(next_offset) OVER (PARTITION BY group_id, topic, partition_id ORDER BY commit_id)
               AS from_offset,
           next_offset AS to_offset
    FROM offset_commits
    QUALIFY to_offset < from_offset
)
SELECT rewinds.*,
       count(*) FILTER (record_offset >= to_offset AND record_offset < from_offset) AS replayed_records
FROM rewinds LEFT JOIN topic_records USING (topic, partition_id)
GROUP BY ALL

SELECT group_id, topic, partition_id, saved_offset, max(record_offset) + 1 AS end_offset,
       CASE WHEN end_offset IS NOT NULL THEN greatest(end_offset - saved_offset, 0) END AS lag_offsets,
       count(*) FILTER (record_offset >= saved_offset) AS pending_records,
       min(appended_at) FILTER (record_offset >= saved_offset) AS oldest_pending_at,
       CASE WHEN end_offset IS NULL THEN 'no_records'
            WHEN saved_offset < min(record_offset) THEN 'expired'
            WHEN saved_offset > end_offset THEN 'ahead'
            WHEN saved_offset = end_offset THEN 'current'
            ELSE 'behind' END AS status
FROM {{ saved_positions }} LEFT JOIN topic_records USING (topic, partition_id)
GROUP BY group_id, topic, partition_id, saved_offset

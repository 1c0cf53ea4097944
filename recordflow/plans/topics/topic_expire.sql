WITH marked AS (
    SELECT topic, partition_id, record_offset,
           bool_and(appended_at < (SELECT max(appended_at) - INTERVAL 168 HOUR FROM topic_records))
               OVER (PARTITION BY topic, partition_id ORDER BY record_offset) AS gone
    FROM topic_records
), losses AS (
    SELECT topic, partition_id, count(DISTINCT group_id) AS losing_groups,
           count(DISTINCT record_offset) AS lost_unread
    FROM marked JOIN {{ saved_positions }} USING (topic, partition_id)
    WHERE gone AND record_offset >= saved_offset
    GROUP BY ALL
)
SELECT topic, partition_id, count(*) FILTER (gone) AS removed, count(*) FILTER (NOT gone) AS kept,
       coalesce(min(record_offset) FILTER (NOT gone), max(record_offset) + 1) AS start_offset,
       max(record_offset) + 1 AS end_offset, coalesce(max(losing_groups), 0) AS losing_groups,
       coalesce(max(lost_unread), 0) AS lost_unread
FROM marked LEFT JOIN losses USING (topic, partition_id)
GROUP BY ALL

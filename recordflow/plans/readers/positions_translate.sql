WITH saved AS {{ saved_positions }}, moved AS (
    SELECT topic, partition_id, record_offset, new_partition,
           row_number() OVER (PARTITION BY topic, new_partition
                              ORDER BY appended_at, partition_id, record_offset) - 1 AS new_offset
    FROM (SELECT *, coalesce({{ crc32 record_key }}, partition_id % 3 + 3) % 3 AS new_partition
          FROM topic_records)
), marked AS (
    SELECT group_id, topic, new_partition, coalesce(record_offset >= saved_offset, true) AS unread,
           bool_or(unread) OVER (PARTITION BY group_id, topic, new_partition ORDER BY new_offset)
               AS to_come
    FROM (SELECT DISTINCT group_id, topic FROM saved) JOIN moved USING (topic)
    LEFT JOIN saved USING (group_id, topic, partition_id)
)
SELECT group_id, topic, new_partition AS partition_id, count(*) FILTER (NOT to_come) AS next_offset,
       count(*) FILTER (unread) AS pending_records,
       count(*) FILTER (to_come AND NOT unread) AS rereads
FROM marked
GROUP BY ALL

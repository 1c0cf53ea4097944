SELECT topic, partition_id, record_offset, new_partition,
       row_number() OVER (PARTITION BY topic, new_partition
                          ORDER BY appended_at, partition_id, record_offset) - 1 AS new_offset
FROM (SELECT *, coalesce({{ crc32 record_key }}, partition_id % 3 + 3) % 3 AS new_partition
      FROM topic_records)

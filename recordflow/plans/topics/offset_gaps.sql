SELECT topic, partition_id, previous + 1 AS first_missing, record_offset - 1 AS last_missing,
       record_offset - previous - 1 AS missing
FROM (SELECT *, lag(record_offset) OVER (PARTITION BY topic, partition_id ORDER BY record_offset)
                    AS previous
      FROM topic_records)
WHERE record_offset - previous > 1

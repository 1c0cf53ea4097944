SELECT topic, partition_id, record_offset, record_ts,
       max(record_ts) OVER (PARTITION BY topic, partition_id ORDER BY record_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
       epoch_us(newest_before) - epoch_us(record_ts) AS late_us
FROM topic_records
WHERE record_ts IS NOT NULL
QUALIFY late_us > 600000000

SELECT producer_id, producer_seq, topic, partition_id, record_offset,
       count(record_offset) OVER attempt AS copies,
       CASE WHEN record_offset IS NULL THEN coalesce(send_error, 'NOT_DELIVERED') END AS error_code
FROM (SELECT DISTINCT * FROM send_attempts)
LEFT JOIN topic_records USING (topic, producer_id, producer_seq)
WINDOW attempt AS (PARTITION BY producer_id, producer_seq)
QUALIFY row_number() OVER (attempt ORDER BY appended_at, partition_id, record_offset) = 1

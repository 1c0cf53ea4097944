WITH latencies AS (
    SELECT group_id, topic, (min(polled_at) AT TIME ZONE 'UTC')::DATE AS poll_day,
           epoch_us(min(polled_at)) - epoch_us(record_ts) AS latency
    FROM {{ deliveries }} JOIN topic_records USING (topic, partition_id, record_offset)
    WHERE record_ts IS NOT NULL
    GROUP BY group_id, topic, partition_id, record_offset, record_ts
)
SELECT group_id, topic, poll_day, count(*) AS records,
       list(latency ORDER BY latency)[(records * 50 + 99) // 100] AS p50_us,
       list(latency ORDER BY latency)[(records * 99 + 99) // 100] AS p99_us, max(latency) AS max_us
FROM latencies
GROUP BY group_id, topic, poll_day

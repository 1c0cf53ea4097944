SELECT producer_id, count(*) AS records,
       list_sort(list(epoch_us(record_ts) - epoch_us(appended_at)))[(records + 1) // 2] AS ahead_us,
       abs(ahead_us) > 60000000 AS is_off
FROM topic_records
WHERE producer_id IS NOT NULL AND record_ts IS NOT NULL
GROUP BY producer_id

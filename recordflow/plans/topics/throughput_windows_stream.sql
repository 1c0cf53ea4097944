SELECT topic, quarter - INTERVAL 15 MINUTES * back AS window_start, count(*) AS records,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTES, coalesce(record_ts, appended_at)) AS quarter,
             unnest([0, 1, 2, 3]) AS back
      FROM topic_records)
GROUP BY ALL

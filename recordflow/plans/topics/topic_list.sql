SELECT topic, count(DISTINCT partition_id) AS partition_count, count(*) AS records,
       max(appended_at) AS last_appended_at
FROM topic_records
GROUP BY topic

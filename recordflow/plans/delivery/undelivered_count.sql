WITH attempts AS (
    SELECT producer_id, min(appended_at) AS landed_at,
           max(sent_at) OVER (PARTITION BY producer_id) + INTERVAL 10 SECONDS AS flush_end
    FROM (SELECT DISTINCT * FROM send_attempts)
    LEFT JOIN topic_records USING (topic, producer_id, producer_seq)
    GROUP BY producer_id, producer_seq, sent_at
)
SELECT producer_id, count(*) AS attempts,
       count(*) FILTER (landed_at IS NULL OR landed_at > flush_end) AS undelivered,
       count(*) FILTER (landed_at IS NULL) AS never_delivered, undelivered > 0 AS failed
FROM attempts
GROUP BY producer_id

SELECT producer_id, producer_seq, topic, sent_at, send_error
FROM (SELECT DISTINCT * FROM send_attempts) AS attempt
WHERE NOT EXISTS (
    FROM topic_records AS copy
    WHERE copy.topic = attempt.topic AND copy.producer_id = attempt.producer_id
      AND copy.producer_seq = attempt.producer_seq
      AND appended_at BETWEEN sent_at - INTERVAL 5 MINUTES AND sent_at + INTERVAL 10 SECONDS)

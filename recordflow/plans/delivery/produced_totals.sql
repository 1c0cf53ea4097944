SELECT topic, count(*) AS attempts, count(DISTINCT producer_id) AS producers,
       count(send_error) AS failed_sends, coalesce(sum(value_bytes), 0)::BIGINT AS value_bytes
FROM (SELECT DISTINCT * FROM send_attempts)
GROUP BY topic

WITH messages AS (
    SELECT *, {{ strict_json value_text }} AS document
    FROM (SELECT *, {{ lenient_text record_value }} AS value_text
          FROM topic_records WHERE topic = 'chat-room')
)
SELECT group_id, partition_id, record_offset,
       CASE WHEN json_type(document) = 'OBJECT' THEN
           if(json_type(document, 'user') = 'VARCHAR', document ->> 'user', 'undefined') || ': '
           || if(json_type(document, 'message') = 'VARCHAR', document ->> 'message', 'undefined')
       END AS line
FROM messages JOIN subscriptions USING (topic)
WHERE joined_at <= appended_at AND (left_at IS NULL OR appended_at < left_at)

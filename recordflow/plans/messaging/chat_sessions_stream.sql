WITH messages AS (
    SELECT document ->> 'user' AS user_name, appended_at
    FROM {{ parsed_records }}
    WHERE topic = 'chat-room' AND json_type(document, 'user') = 'VARCHAR'
), paused AS (
    SELECT *, appended_at - lag(appended_at) OVER (PARTITION BY user_name ORDER BY appended_at) AS pause
    FROM messages
)
SELECT user_name, min(appended_at) AS first_at, max(appended_at) AS last_at, count(*) AS messages
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
                    OVER (PARTITION BY user_name ORDER BY appended_at) AS session_no
      FROM paused)
GROUP BY user_name, session_no

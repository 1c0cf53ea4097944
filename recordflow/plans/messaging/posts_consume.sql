SELECT partition_id, record_offset,
       CASE WHEN json_type(document, 'author') = 'VARCHAR' THEN document ->> 'author' END AS author,
       CASE WHEN json_type(document, 'content') = 'VARCHAR' THEN document ->> 'content' END
           AS post_text,
       CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d')
             AND NOT starts_with(stamp, '0000')
            THEN try_cast(stamp AS TIMESTAMP) END AS created_at
FROM (SELECT *, document ->> 'created_at' AS stamp FROM {{ parsed_records }})
WHERE topic = 'my_test_topic' AND json_type(document) = 'OBJECT'

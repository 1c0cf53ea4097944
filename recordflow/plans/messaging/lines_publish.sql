WITH keyed AS (
    SELECT input_id, line_no, line, coalesce(topic, 'test-topic') AS topic,
           encode((row_number() OVER (PARTITION BY input_id ORDER BY line_no) - 1)::VARCHAR) AS line_key
    FROM {{ typed_lines }}
    WHERE program_name = 'lines' AND line <> ''
)
SELECT input_id, decode(line_key) AS key_text, line AS value_text, topic, partition_id,
       row_number() OVER (PARTITION BY topic, partition_id ORDER BY input_id, line_no) - 1
           AS record_offset
FROM (SELECT *, {{ crc32 line_key }} % 3 AS partition_id FROM keyed)

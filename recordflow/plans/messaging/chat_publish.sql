SELECT input_id, line_no,
       row_number() OVER (ORDER BY started_at, input_id, line_no) - 1 AS record_offset,
       user_name, line AS message
FROM {{ typed_lines }}
WHERE program_name = 'chat'

SELECT topic, partition_id, record_offset, try(decode(record_value)) IS NOT NULL AS is_valid,
       try(decode(record_value)) AS strict_text, {{ lenient_text record_value }} AS lenient_text,
       length(lenient_text) AS char_count, strlen(lenient_text) AS encoded_bytes
FROM topic_records
WHERE record_value IS NOT NULL

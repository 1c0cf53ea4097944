-- The polls that gave a record.
SELECT * FROM poll_results
WHERE error_code IS NULL AND topic IS NOT NULL AND partition_id IS NOT NULL
  AND record_offset IS NOT NULL

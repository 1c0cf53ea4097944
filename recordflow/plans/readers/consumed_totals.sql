SELECT run_id, group_id,
       count(*) FILTER (error_code IS NULL AND record_offset IS NOT NULL) AS received,
       count(*) FILTER (error_code IS NULL AND record_offset IS NULL) AS empty_polls,
       count(*) FILTER (error_code = 'PARTITION_EOF') AS partition_ends,
       count(*) FILTER (error_code <> 'PARTITION_EOF') AS errors
FROM poll_results
GROUP BY run_id, group_id

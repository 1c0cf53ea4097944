SELECT run_id, poll_no, if(error_code IS NULL, 'record', 'error') AS outcome, error_code,
       CASE WHEN error_code IS NULL THEN count(*) FILTER (error_code IS NULL) OVER earlier END
           AS ordinal,
       count(error_code) OVER earlier > 0 AS after_error
FROM poll_results
WHERE error_code <> 'PARTITION_EOF' OR (error_code IS NULL AND record_offset IS NOT NULL)
WINDOW earlier AS (PARTITION BY run_id ORDER BY poll_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)

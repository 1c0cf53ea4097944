WITH centred AS (
    SELECT job_name, instance_name, label_text, sample_ts, sample_value,
           median(sample_value) OVER (PARTITION BY job_name, instance_name, label_text) AS usual
    FROM {{ stored_samples }}
    WHERE metric_name = 'queue_depth'
)
SELECT *, median(abs(sample_value - usual)) OVER series AS spread
FROM centred
WINDOW series AS (PARTITION BY job_name, instance_name, label_text)
QUALIFY count(*) OVER series >= 10 AND spread > 0 AND abs(sample_value - usual) > 5 * spread

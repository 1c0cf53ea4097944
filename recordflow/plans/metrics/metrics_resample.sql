SELECT job_name, instance_name, metric_name, label_text,
       time_bucket(INTERVAL 30 SECONDS, sample_ts) AS window_start,
       max(sample_ts) AS sample_ts, arg_max(sample_value, sample_ts) AS sample_value
FROM {{ stored_samples }}
GROUP BY ALL

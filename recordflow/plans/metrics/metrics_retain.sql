SELECT job_name, instance_name, metric_name,
       coalesce(array_to_string(list_sort(label_pairs), ','), '') AS label_text,
       sample_ts, sample_value
FROM metric_samples
WHERE sample_ts >= (SELECT max(sample_ts) - INTERVAL 200 HOURS FROM metric_samples)

-- The metric store's finite samples, with the greatest value for each series and time.
SELECT job_name, instance_name, metric_name,
       coalesce(list_sort([pair FOR pair IN label_pairs IF pair IS NOT NULL]), []) AS pairs,
       coalesce(array_to_string(list_sort(label_pairs), ','), '') AS label_text,
       sample_ts, max(sample_value) AS sample_value
FROM metric_samples
WHERE isfinite(sample_value)
GROUP BY ALL

SELECT job_name, instance_name, label_text, count(*) AS samples,
       regr_slope(sample_value, hours) AS bytes_per_hour,
       max(sample_ts) + INTERVAL 24 HOURS AS forecast_at,
       regr_intercept(sample_value, hours) + 24 * bytes_per_hour AS forecast_bytes
FROM (SELECT *, (epoch_us(sample_ts) - max(epoch_us(sample_ts))
                     OVER (PARTITION BY job_name, instance_name, label_text)) / 3.6e9 AS hours
      FROM {{ stored_samples }}
      WHERE metric_name = 'disk_used_bytes')
GROUP BY job_name, instance_name, label_text
HAVING count(*) >= 2

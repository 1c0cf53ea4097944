SELECT job_name, instance_name, label_text, time_bucket(INTERVAL 1 MINUTE, sample_ts) AS window_start,
       sum(if(sample_value < previous, sample_value, sample_value - previous)) AS increase,
       increase / 60 AS rate_per_s, count(*) FILTER (sample_value < previous) AS restarts
FROM (SELECT *, lag(sample_value) OVER (PARTITION BY job_name, instance_name, label_text
                                        ORDER BY sample_ts) AS previous
      FROM {{ stored_samples }}
      WHERE metric_name = 'request_errors_total')
WHERE previous IS NOT NULL
GROUP BY job_name, instance_name, label_text, window_start

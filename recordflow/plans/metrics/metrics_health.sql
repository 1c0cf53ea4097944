SELECT job_name, instance_name, time_bucket(INTERVAL 5 MINUTES, sample_ts) AS window_start,
       count(*) AS scrapes, count(*) FILTER (up) / count(*) AS up_share,
       arg_max(up, sample_ts) AS last_up
FROM (SELECT job_name, instance_name, sample_ts, bool_or(sample_value = 1) AS up
      FROM metric_samples
      WHERE metric_name = 'up' AND sample_value IN (0, 1)
      GROUP BY ALL)
GROUP BY ALL

WITH health AS (
    SELECT job_name, instance_name, time_bucket(INTERVAL 1 HOUR, scraped_at) AS hour_start,
           count(*) AS scrapes, count(*) FILTER (http_status = 200) / count(*) AS up_share
    FROM (SELECT DISTINCT * FROM scrape_bodies)
    GROUP BY ALL
), steps AS (
    SELECT job_name, instance_name, metric_name,
           time_bucket(INTERVAL 1 HOUR, scraped_at) AS hour_start, max(sample_value) AS reading,
           lag(reading) OVER (PARTITION BY job_name, instance_name, metric_name, label_text
                              ORDER BY scraped_at) AS previous,
           if(reading < previous, reading, reading - previous) AS step
    FROM {{ scraped_samples }}
    WHERE isfinite(sample_value)
    GROUP BY job_name, instance_name, metric_name, label_text, scraped_at
)
SELECT job_name, instance_name, hour_start, scrapes, up_share,
       coalesce(sum(step) FILTER (metric_name = 'requests_total'), 0) AS requests,
       coalesce(sum(step) FILTER (metric_name = 'request_errors_total'), 0) AS errors,
       errors / nullif(requests, 0) AS error_share,
       coalesce(sum(step) FILTER (metric_name = 'request_latency_seconds_sum'), 0)
       / nullif(sum(step) FILTER (metric_name = 'request_latency_seconds_count'), 0) AS mean_latency_s
FROM health LEFT JOIN steps USING (job_name, instance_name, hour_start)
GROUP BY job_name, instance_name, hour_start, scrapes, up_share

SELECT job_name, instance_name, metric_name, label_text, sample_ts, max(sample_value) AS sample_value,
       if(count(DISTINCT source) = 2, 'both', min(source)) AS origin
FROM (SELECT *, 'stored' AS source FROM {{ stored_samples }}
      UNION ALL BY NAME
      SELECT *, 'scraped' AS source FROM {{ scraped_samples }} WHERE isfinite(sample_value))
GROUP BY ALL

WITH samples AS (
    SELECT DISTINCT job_name, metric_name, sample_ts, (sample_ts AT TIME ZONE 'UTC')::DATE AS sample_day,
           (instance_name,
            coalesce(list_sort([pair FOR pair IN label_pairs IF pair IS NOT NULL]), [])) AS series
    FROM metric_samples
)
SELECT job_name, metric_name, sample_day, count(DISTINCT series) AS active_series,
       count(DISTINCT series) FILTER (sample_day = first_day) AS new_series, count(*) AS samples
FROM (SELECT *, min(sample_day) OVER (PARTITION BY job_name, metric_name, series) AS first_day
      FROM samples)
GROUP BY ALL

WITH growth AS (
    SELECT job_name, time_bucket(INTERVAL 1 HOUR, sample_ts) AS hour_start, bound,
           sum(if(sample_value < previous, sample_value, sample_value - previous)) AS counted
    FROM (SELECT *, lag(sample_value) OVER (PARTITION BY job_name, instance_name, pairs
                                            ORDER BY sample_ts) AS previous
          FROM {{ latency_buckets }})
    WHERE previous IS NOT NULL
    GROUP BY ALL
), histograms AS (
    SELECT job_name, hour_start, max(raised) AS requests, requests * 99 / 100 AS wanted,
           [0] || list(bound ORDER BY bound) AS bounds, [0] || list(raised ORDER BY bound) AS counts
    FROM (SELECT *, max(counted) OVER (PARTITION BY job_name, hour_start ORDER BY bound) AS raised
          FROM growth)
    GROUP BY job_name, hour_start
    HAVING isinf(max(bound)) AND isfinite(min(bound)) AND requests > 0
)
SELECT job_name, hour_start, requests,
       bounds[i] + if(isinf(bounds[i + 1]), 0, (bounds[i + 1] - bounds[i]) * (wanted - counts[i])
                                               / (counts[i + 1] - counts[i])) AS p99_s
FROM (SELECT *, len([n FOR n IN counts IF n < wanted]) AS i FROM histograms)

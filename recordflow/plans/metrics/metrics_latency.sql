WITH newest AS (
    SELECT job_name, instance_name, bound,
           coalesce(array_to_string([pair FOR pair IN pairs IF pair <> bounds[1]], ','), '') AS labels,
           arg_max(sample_value, (sample_ts, sample_value)) AS counted
    FROM {{ latency_buckets }}
    GROUP BY ALL
), histograms AS (
    SELECT job_name, instance_name, labels, max(raised) AS requests,
           [0] || list(bound ORDER BY bound) AS bounds, [0] || list(raised ORDER BY bound) AS counts
    FROM (SELECT *, max(counted) OVER (PARTITION BY job_name, instance_name, labels ORDER BY bound)
                        AS raised
          FROM newest)
    GROUP BY job_name, instance_name, labels
    HAVING isinf(max(bound)) AND isfinite(min(bound)) AND requests > 0
)
SELECT job_name, instance_name, labels AS label_text, pct, requests,
       bounds[i] + if(isinf(bounds[i + 1]), 0, (bounds[i + 1] - bounds[i]) * (wanted - counts[i])
                                               / (counts[i + 1] - counts[i])) AS latency_s
FROM (SELECT *, requests * pct / 100 AS wanted, len([n FOR n IN counts IF n < wanted]) AS i
      FROM (SELECT *, unnest([50, 90, 99]) AS pct FROM histograms))

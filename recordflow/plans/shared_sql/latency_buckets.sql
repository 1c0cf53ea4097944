-- The latency samples that have exactly one bound.
SELECT *, try_cast(bounds[1][5:-2] AS DOUBLE) AS bound
FROM (SELECT *, [pair FOR pair IN pairs IF regexp_full_match(
                     pair, 'le="([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|\+Inf)"')] AS bounds
      FROM {{ stored_samples }}
      WHERE metric_name = 'request_latency_seconds_bucket')
WHERE len(bounds) = 1

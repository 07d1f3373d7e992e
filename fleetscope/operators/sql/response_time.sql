SELECT cluster, instance, time, round(CAST(avg(value) * 1000 AS DECIMAL(38,10)), 2)::DOUBLE AS latency_ms FROM (
  SELECT DISTINCT * FROM metric_samples
  WHERE metric = 'tidb_query_duration' AND quantile = 0.5 AND value IS NOT NULL
    AND time <= TIMESTAMP '{as_of}' AND time > TIMESTAMP '{as_of}' - INTERVAL 60 MINUTE)
GROUP BY cluster, instance, time

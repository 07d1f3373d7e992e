WITH m AS (
  SELECT cluster, split_part(instance, ':', 1) AS host_ip, time, max(value) AS value FROM metric_samples
  WHERE metric = 'node_memory_usage' AND value IS NOT NULL
    AND time BETWEEN TIMESTAMP '{as_of}' - INTERVAL 7 DAY AND TIMESTAMP '{as_of}'
  GROUP BY ALL),
hn AS (SELECT cluster, host_ip, min(hostname) AS hostname FROM fleet_nodes GROUP BY ALL)
SELECT m.cluster, m.host_ip, hn.hostname, m.time, round(CAST(m.value / 100 AS DECIMAL(38,10)), 2)::DOUBLE AS usage_ratio
FROM m JOIN hn ON m.cluster = hn.cluster AND m.host_ip = hn.host_ip

WITH 
cap AS (
  SELECT cluster, split_part(instance, ':', 1) AS host_ip, device, mountpoint,
    arg_max(value, (time, value)) FILTER (WHERE metric = 'node_disk_size') AS total_bytes,
    arg_max(value, (time, value)) FILTER (WHERE metric = 'node_disk_available_size') AS available_bytes
  FROM metric_samples
  WHERE metric IN ('node_disk_size', 'node_disk_available_size') AND value IS NOT NULL
    AND time <= TIMESTAMP '{as_of}' AND time > TIMESTAMP '{as_of}' - INTERVAL 5 MINUTE
  GROUP BY cluster, instance, device, mountpoint),
hn AS (SELECT cluster, host_ip, min(hostname) AS hostname FROM fleet_nodes GROUP BY ALL)
,
du AS (
  SELECT cap.cluster, cap.host_ip, hn.hostname, device, mountpoint,
    round(CAST(total_bytes / 1073741824.0 AS DECIMAL(38,10)), 2)::DOUBLE AS total_gib,
    round(CAST(available_bytes / 1073741824.0 AS DECIMAL(38,10)), 2)::DOUBLE AS available_gib,
    CASE WHEN total_bytes <> 0 THEN round(CAST((total_bytes - available_bytes) / total_bytes AS DECIMAL(38,10)), 2)::DOUBLE END AS used_ratio
  FROM cap LEFT JOIN hn ON cap.cluster = hn.cluster AND cap.host_ip = hn.host_ip)

SELECT cluster, host_ip, hostname, device, mountpoint, total_gib, used_ratio * 100 AS used_pct FROM du
WHERE starts_with(mountpoint, '/tidb') OR mountpoint IN ('/', '/home')

WITH cap AS (
  SELECT cluster, split_part(instance, ':', 1) AS host_ip, device, mountpoint,
    arg_max(value, (time, value)) FILTER (WHERE metric = 'node_disk_size') AS total_bytes,
    arg_max(value, (time, value)) FILTER (WHERE metric = 'node_disk_available_size') AS available_bytes
  FROM metric_samples
  WHERE metric IN ('node_disk_size', 'node_disk_available_size') AND value IS NOT NULL
    AND time <= TIMESTAMP '{as_of}' AND time > TIMESTAMP '{as_of}' - INTERVAL 5 MINUTE
  GROUP BY cluster, instance, device, mountpoint),
mnt AS (
  SELECT cluster, host_ip, mountpoint,
    arg_max(total_bytes, (total_bytes, available_bytes)) AS total_bytes,
    arg_max(available_bytes, (total_bytes, available_bytes)) AS free_bytes
  FROM cap GROUP BY ALL),alarm AS (
  SELECT cluster, host_ip, mountpoint, total_bytes, total_bytes - free_bytes AS used_bytes,
    round(CAST((total_bytes - free_bytes) / total_bytes AS DECIMAL(38,10)), 2)::DOUBLE AS used_ratio
  FROM mnt WHERE total_bytes <> 0 AND round(CAST((total_bytes - free_bytes) / total_bytes AS DECIMAL(38,10)), 2)::DOUBLE > 0.8)SELECT * FROM alarm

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
  FROM cap GROUP BY ALL),f AS (SELECT DISTINCT * FROM archive_files),
fg AS (
  SELECT cluster, host, mount,
    count(*) FILTER (WHERE mtime > TIMESTAMP '{as_of}' - INTERVAL 60 MINUTE AND mtime <= TIMESTAMP '{as_of}') AS recent_files,
    coalesce(sum(size) FILTER (WHERE mtime > TIMESTAMP '{as_of}' - INTERVAL 60 MINUTE AND mtime <= TIMESTAMP '{as_of}'), 0)::BIGINT AS recent_bytes
  FROM f GROUP BY ALL),
gb AS (
  SELECT fg.cluster, fg.host, fg.mount, recent_files, recent_bytes,
    CASE WHEN total_bytes <> 0 THEN round(CAST(recent_bytes / total_bytes AS DECIMAL(38,10)), 2)::DOUBLE END AS recent_ratio,
    recent_files >= 2 AND coalesce(CASE WHEN total_bytes <> 0 THEN round(CAST(recent_bytes / total_bytes AS DECIMAL(38,10)), 2)::DOUBLE END > 0.1, FALSE) AS burst
  FROM fg JOIN mnt ON fg.cluster = mnt.cluster AND fg.host = mnt.host_ip AND fg.mount = mnt.mountpoint)SELECT * FROM gb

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
  FROM mnt WHERE total_bytes <> 0 AND round(CAST((total_bytes - free_bytes) / total_bytes AS DECIMAL(38,10)), 2)::DOUBLE > 0.8),f AS (SELECT DISTINCT * FROM archive_files),
fg AS (
  SELECT cluster, host, mount,
    count(*) FILTER (WHERE mtime > TIMESTAMP '{as_of}' - INTERVAL 60 MINUTE AND mtime <= TIMESTAMP '{as_of}') AS recent_files,
    coalesce(sum(size) FILTER (WHERE mtime > TIMESTAMP '{as_of}' - INTERVAL 60 MINUTE AND mtime <= TIMESTAMP '{as_of}'), 0)::BIGINT AS recent_bytes
  FROM f GROUP BY ALL),
gb AS (
  SELECT fg.cluster, fg.host, fg.mount, recent_files, recent_bytes,
    CASE WHEN total_bytes <> 0 THEN round(CAST(recent_bytes / total_bytes AS DECIMAL(38,10)), 2)::DOUBLE END AS recent_ratio,
    recent_files >= 2 AND coalesce(CASE WHEN total_bytes <> 0 THEN round(CAST(recent_bytes / total_bytes AS DECIMAL(38,10)), 2)::DOUBLE END > 0.1, FALSE) AS burst
  FROM fg JOIN mnt ON fg.cluster = mnt.cluster AND fg.host = mnt.host_ip AND fg.mount = mnt.mountpoint),tg AS (
  SELECT a.cluster, a.host_ip AS host, a.mountpoint AS mount, a.total_bytes, a.used_bytes,
    CASE WHEN gb.burst THEN 0.6 ELSE 0.7 END AS target
  FROM alarm a LEFT JOIN gb ON a.cluster = gb.cluster AND a.host_ip = gb.host AND a.mountpoint = gb.mount),
bf AS (
  SELECT DISTINCT cluster, host, mount, path, size, mtime FROM archive_files
  WHERE file_kind = 'binlog' AND mtime <= TIMESTAMP '{as_of}'),
run AS (
  SELECT bf.*, tg.total_bytes, tg.used_bytes, tg.target,
    sum(size) OVER (PARTITION BY bf.cluster, bf.host, bf.mount ORDER BY mtime, path ROWS UNBOUNDED PRECEDING) AS running,
    row_number() OVER (PARTITION BY bf.cluster, bf.host, bf.mount ORDER BY mtime, path) AS order_no
  FROM bf JOIN tg ON bf.cluster = tg.cluster AND bf.host = tg.host AND bf.mount = tg.mount),
plan AS (
  SELECT cluster, host, mount, path, size, mtime, order_no, (used_bytes - running) / total_bytes AS projected_ratio
  FROM run WHERE (used_bytes - running) / total_bytes >= target)SELECT * FROM plan

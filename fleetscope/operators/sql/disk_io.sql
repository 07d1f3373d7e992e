WITH s AS (
  SELECT cluster, split_part(instance, ':', 1) AS host_ip, device, metric, mode, value, date_trunc('minute', time) AS minute
  FROM metric_samples
  WHERE time <= TIMESTAMP '{as_of}' AND time > TIMESTAMP '{as_of}' - INTERVAL 60 MINUTE),
dev AS (
  SELECT cluster, host_ip, device, minute,
    max(value) FILTER (WHERE metric = 'node_disk_iops') AS iops,
    max(value) FILTER (WHERE metric = 'node_disk_io_util') AS util,
    max(value) FILTER (WHERE metric = 'node_disk_read_latency') AS rlat,
    max(value) FILTER (WHERE metric = 'node_disk_write_latency') AS wlat
  FROM s WHERE metric IN ('node_disk_iops', 'node_disk_io_util', 'node_disk_read_latency', 'node_disk_write_latency')
  GROUP BY ALL),
h AS (
  SELECT cluster, host_ip, minute,
    max(value) FILTER (WHERE metric = 'node_cpu_usage' AND mode = 'idle') AS idle,
    max(value) FILTER (WHERE metric = 'tikv_disk_read_bytes') AS rb,
    max(value) FILTER (WHERE metric = 'tikv_disk_write_bytes') AS wb
  FROM s GROUP BY ALL),
mnt AS (
  SELECT cluster, split_part(instance, ':', 1) AS host_ip, device, min(mountpoint) AS mountpoint FROM metric_samples
  WHERE metric = 'node_disk_size' AND starts_with(mountpoint, '/') GROUP BY ALL)
SELECT dev.cluster, dev.host_ip, dev.device, mnt.mountpoint, dev.minute,
  round(CAST(iops AS DECIMAL(38,10)), 2)::DOUBLE AS iops, round(CAST(util AS DECIMAL(38,10)), 2)::DOUBLE AS io_util, round(CAST(rlat AS DECIMAL(38,10)), 2)::DOUBLE AS read_latency_ms, round(CAST(wlat AS DECIMAL(38,10)), 2)::DOUBLE AS write_latency_ms,
  round(CAST(rb / 1048576.0 AS DECIMAL(38,10)), 2)::DOUBLE AS read_mib, round(CAST(wb / 1048576.0 AS DECIMAL(38,10)), 2)::DOUBLE AS write_mib,
  CASE WHEN iops <> 0 THEN round(CAST((rb + wb) / 1024 / iops AS DECIMAL(38,10)), 0)::DOUBLE END AS io_size_kib,
  round(CAST((100 - idle) / 100 AS DECIMAL(38,10)), 2)::DOUBLE AS cpu_busy
FROM dev JOIN h ON dev.cluster = h.cluster AND dev.host_ip = h.host_ip AND dev.minute = h.minute
JOIN mnt ON dev.cluster = mnt.cluster AND dev.host_ip = mnt.host_ip AND dev.device = mnt.device
WHERE dev.iops IS NOT NULL AND h.idle IS NOT NULL

WITH s AS (
  SELECT DISTINCT * FROM metric_samples WHERE metric = 'node_disk_available_size' AND isfinite(value)),
g AS (
  SELECT cluster, split_part(instance, ':', 1) AS host_ip, device, mountpoint,
    arg_max(value, (time, -value)) AS free_bytes,
    CASE WHEN min(time) < max(time) THEN regr_slope(value, (epoch_us(time) - epoch_us(TIMESTAMP '2024-03-01')) / 3.6e9) END AS slope
  FROM s GROUP BY ALL),
steady AS (SELECT * REPLACE (CASE WHEN abs(slope) <= 1000 THEN 0 ELSE slope END AS slope) FROM g)
SELECT cluster, host_ip, device, mountpoint, free_bytes, slope AS slope_bytes_per_hour,
  CASE WHEN slope < 0 THEN free_bytes / -slope END AS hours_left
FROM steady

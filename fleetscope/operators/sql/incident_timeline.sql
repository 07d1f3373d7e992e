WITH slow AS (
  SELECT cluster, date_trunc('minute', time) AS minute, count(*) AS statements,
    sum(query_time) FILTER (WHERE NOT isnan(query_time)) AS seconds, count(*) FILTER (WHERE NOT succ) AS failed
  FROM (SELECT DISTINCT * FROM slow_log WHERE NOT is_internal) GROUP BY ALL),
active AS (
  SELECT cluster, snapshot_ts, count(*) FILTER (WHERE command <> 'Sleep') AS n FROM (SELECT DISTINCT * FROM session_snaps) GROUP BY ALL),
waiting AS (SELECT cluster, snapshot_ts, count(DISTINCT trx_id) AS n FROM lock_waits GROUP BY ALL),
load AS (
  SELECT cluster, date_trunc('minute', time) AS minute,
    100 - min(value) FILTER (WHERE metric = 'node_cpu_usage') AS cpu_busy_pct, max(value) FILTER (WHERE metric = 'node_disk_io_util') AS io_util
  FROM metric_samples
  WHERE ((metric = 'node_cpu_usage' AND mode = 'idle') OR metric = 'node_disk_io_util') AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY ALL),
minutes AS (
  SELECT cluster, minute FROM slow UNION SELECT cluster, date_trunc('minute', snapshot_ts) FROM active
  UNION SELECT cluster, date_trunc('minute', snapshot_ts) FROM waiting UNION SELECT cluster, minute FROM load)
SELECT m.cluster, m.minute, coalesce(s.statements, 0) AS slow_statements, coalesce(s.seconds, 0) AS slow_seconds, coalesce(s.failed, 0) AS failed,
  coalesce((SELECT max(n) FROM active a WHERE a.cluster = m.cluster AND date_trunc('minute', a.snapshot_ts) = m.minute), 0) AS active_sessions,
  coalesce((SELECT max(n) FROM waiting w WHERE w.cluster = m.cluster AND date_trunc('minute', w.snapshot_ts) = m.minute), 0) AS waiting_transactions,
  l.cpu_busy_pct, l.io_util
FROM minutes m LEFT JOIN slow s USING (cluster, minute) LEFT JOIN load l USING (cluster, minute)

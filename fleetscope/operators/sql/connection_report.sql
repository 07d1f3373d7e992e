WITH c AS (
  SELECT cluster, instance AS status_address, arg_max(value, (time, value)) AS connections
  FROM metric_samples
  WHERE metric = 'tidb_connection_count' AND value IS NOT NULL
    AND time <= TIMESTAMP '{as_of}' AND time > TIMESTAMP '{as_of}' - INTERVAL 5 MINUTE
  GROUP BY ALL),
l AS (
  SELECT cluster, instance,
    coalesce(min(TRY_CAST(trim(value) AS BIGINT)) FILTER (WHERE name = 'instance.max_connections'),
             min(TRY_CAST(trim(value) AS BIGINT)) FILTER (WHERE name = 'max-server-connections')) AS max_connections
  FROM cluster_settings
  WHERE component = 'tidb' AND name IN ('instance.max_connections', 'max-server-connections')
  GROUP BY ALL)
, cu AS (SELECT n.cluster, n.instance, n.hostname, c.connections, l.max_connections,
  CASE WHEN c.connections IS NULL THEN NULL
       WHEN l.max_connections <= 0 THEN 0.0
       ELSE round(CAST(100.0 * c.connections / l.max_connections AS DECIMAL(38,10)), 2)::DOUBLE END AS usage_pct
FROM fleet_nodes n
LEFT JOIN c ON n.cluster = c.cluster AND n.status_address = c.status_address
LEFT JOIN l ON n.cluster = l.cluster AND n.instance = l.instance
WHERE n.role = 'tidb'
), latest AS (
  SELECT cluster, max(snapshot_ts) AS ts FROM session_snaps WHERE snapshot_ts <= TIMESTAMP '{as_of}' GROUP BY cluster),
act AS (
  SELECT s.cluster, count(*) FILTER (WHERE s.command <> 'Sleep') AS active FROM session_snaps s
  JOIN latest l ON s.cluster = l.cluster AND s.snapshot_ts = l.ts GROUP BY s.cluster)
SELECT cu.cluster, cu.instance, cu.connections, coalesce(act.active, 0)::BIGINT AS active,
  greatest(cu.connections, coalesce(act.active, 0)::DOUBLE) AS shown, cu.max_connections,
  CASE WHEN coalesce(cu.max_connections, 0) <= 0 THEN 0.0
       ELSE round(CAST(100.0 * greatest(cu.connections, coalesce(act.active, 0)::DOUBLE) / cu.max_connections AS DECIMAL(38,10)), 2)::DOUBLE END AS shown_pct
FROM cu LEFT JOIN act ON cu.cluster = act.cluster

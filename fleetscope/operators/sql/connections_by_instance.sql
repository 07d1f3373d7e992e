WITH h AS (SELECT cluster, instance, min(hostname) AS hostname FROM fleet_nodes GROUP BY ALL)
SELECT s.cluster, s.snapshot_ts, s.instance, h.hostname, count(*) AS total_sessions,
  count(*) FILTER (WHERE s.command <> 'Sleep') AS active_sessions
FROM session_snaps s LEFT JOIN h ON s.cluster = h.cluster AND s.instance = h.instance
GROUP BY s.cluster, s.snapshot_ts, s.instance, h.hostname

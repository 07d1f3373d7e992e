WITH t AS (
  SELECT cluster, snapshot_ts, session_id, bool_or(state = 'LockWaiting') AS w
  FROM trx_snaps GROUP BY ALL)
SELECT s.cluster, s.snapshot_ts,
  count(DISTINCT s.id) FILTER (WHERE s.command <> 'Sleep' AND t.session_id IS NOT NULL) AS trx_sessions,
  count(DISTINCT s.id) FILTER (WHERE s.command <> 'Sleep' AND t.w) AS lock_waiting,
  count(DISTINCT s.id) FILTER (WHERE s.command = 'Sleep' AND t.session_id IS NOT NULL) AS idle_in_trx
FROM session_snaps s
LEFT JOIN t ON s.cluster = t.cluster AND s.snapshot_ts = t.snapshot_ts AND s.id = t.session_id
GROUP BY s.cluster, s.snapshot_ts

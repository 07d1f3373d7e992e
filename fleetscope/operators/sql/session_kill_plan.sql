WITH latest AS (
  SELECT cluster, max(snapshot_ts) AS ts FROM session_snaps WHERE snapshot_ts <= TIMESTAMP '{as_of}' GROUP BY cluster)
SELECT s.cluster, s.snapshot_ts, s.instance, s.id, s."user", s.host, s.db, s.command,
  'KILL TIDB ' || s.id || ';' AS kill_sql
FROM session_snaps s JOIN latest l ON s.cluster = l.cluster AND s.snapshot_ts = l.ts

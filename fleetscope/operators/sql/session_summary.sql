WITH 
e AS (SELECT DISTINCT cluster, snapshot_ts, trx_id AS waiter_trx_id, current_holding_trx_id AS holder_trx_id
      FROM lock_waits WHERE current_holding_trx_id IS NOT NULL),
lvl0 AS (
  SELECT e.*, 0 AS level, e.holder_trx_id AS root_holder_trx_id FROM e
  WHERE NOT EXISTS (SELECT 1 FROM lock_waits w WHERE w.cluster = e.cluster AND w.snapshot_ts = e.snapshot_ts AND w.trx_id = e.holder_trx_id))
,
roots AS (
  SELECT DISTINCT r.cluster, r.snapshot_ts, t.session_id FROM (
    SELECT DISTINCT cluster, snapshot_ts, current_holding_trx_id AS trx_id FROM lock_waits w
    WHERE current_holding_trx_id IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM lock_waits x WHERE x.cluster = w.cluster AND x.snapshot_ts = w.snapshot_ts AND x.trx_id = w.current_holding_trx_id)) r
  LEFT JOIN (SELECT DISTINCT cluster, snapshot_ts, id, session_id FROM trx_snaps) t
    ON r.cluster = t.cluster AND r.snapshot_ts = t.snapshot_ts AND r.trx_id = t.id)
,
a AS (SELECT cluster, snapshot_ts, count(*) FILTER (WHERE command <> 'Sleep') AS active_sessions FROM session_snaps GROUP BY ALL),
c AS (SELECT cluster, snapshot_ts, count(*) AS n FROM lvl0 GROUP BY ALL),
r AS (SELECT cluster, snapshot_ts, count(DISTINCT session_id) AS n FROM roots GROUP BY ALL)
SELECT a.cluster, a.snapshot_ts, a.active_sessions, coalesce(c.n, 0)::BIGINT AS chain_edges, coalesce(r.n, 0)::BIGINT AS lock_roots
FROM a LEFT JOIN c ON a.cluster = c.cluster AND a.snapshot_ts = c.snapshot_ts
LEFT JOIN r ON a.cluster = r.cluster AND a.snapshot_ts = r.snapshot_ts

WITH 
roots AS (
  SELECT DISTINCT r.cluster, r.snapshot_ts, t.session_id FROM (
    SELECT DISTINCT cluster, snapshot_ts, current_holding_trx_id AS trx_id FROM lock_waits w
    WHERE current_holding_trx_id IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM lock_waits x WHERE x.cluster = w.cluster AND x.snapshot_ts = w.snapshot_ts AND x.trx_id = w.current_holding_trx_id)) r
  LEFT JOIN (SELECT DISTINCT cluster, snapshot_ts, id, session_id FROM trx_snaps) t
    ON r.cluster = t.cluster AND r.snapshot_ts = t.snapshot_ts AND r.trx_id = t.id)
,
polls AS (
  SELECT cluster, snapshot_ts, CAST(count(*) OVER (PARTITION BY cluster) - rn + 1 AS INTEGER) AS poll FROM (
    SELECT cluster, snapshot_ts, row_number() OVER (PARTITION BY cluster ORDER BY snapshot_ts DESC) AS rn
    FROM (SELECT DISTINCT cluster, snapshot_ts FROM trx_snaps WHERE snapshot_ts <= TIMESTAMP '{as_of}'))
  WHERE rn <= 3),
g AS (
  SELECT r.cluster, r.session_id,
    coalesce(max(CASE WHEN p.poll = 1 THEN 1 END), 0)::BIGINT AS in_poll_1,
    coalesce(max(CASE WHEN p.poll = 2 THEN 1 END), 0)::BIGINT AS in_poll_2,
    coalesce(max(CASE WHEN p.poll = 3 THEN 1 END), 0)::BIGINT AS in_poll_3
  FROM roots r JOIN polls p ON r.cluster = p.cluster AND r.snapshot_ts = p.snapshot_ts
  WHERE r.session_id IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN in_poll_1 = 1 AND in_poll_2 = 1 AND in_poll_3 = 1 THEN 'stable' ELSE 'changed' END AS status FROM g

WITH 
roots AS (
  SELECT DISTINCT r.cluster, r.snapshot_ts, t.session_id FROM (
    SELECT DISTINCT cluster, snapshot_ts, current_holding_trx_id AS trx_id FROM lock_waits w
    WHERE current_holding_trx_id IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM lock_waits x WHERE x.cluster = w.cluster AND x.snapshot_ts = w.snapshot_ts AND x.trx_id = w.current_holding_trx_id)) r
  LEFT JOIN (SELECT DISTINCT cluster, snapshot_ts, id, session_id FROM trx_snaps) t
    ON r.cluster = t.cluster AND r.snapshot_ts = t.snapshot_ts AND r.trx_id = t.id)
SELECT * FROM roots

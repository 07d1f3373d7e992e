WITH 
e AS (SELECT DISTINCT cluster, snapshot_ts, trx_id AS waiter_trx_id, current_holding_trx_id AS holder_trx_id
      FROM lock_waits WHERE current_holding_trx_id IS NOT NULL),
lvl0 AS (
  SELECT e.*, 0 AS level, e.holder_trx_id AS root_holder_trx_id FROM e
  WHERE NOT EXISTS (SELECT 1 FROM lock_waits w WHERE w.cluster = e.cluster AND w.snapshot_ts = e.snapshot_ts AND w.trx_id = e.holder_trx_id))
SELECT cluster, snapshot_ts, waiter_trx_id, holder_trx_id, CAST(level AS INTEGER) AS level, root_holder_trx_id FROM lvl0

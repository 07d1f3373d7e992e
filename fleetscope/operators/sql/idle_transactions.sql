-- Idle (Sleep) sessions holding a transaction open for at least 60 s at a snapshot, with the
-- transaction's start decoded from its clock id, whole seconds open, the distinct transactions
-- waiting on it in that snapshot and the statement that would end the session.
WITH t AS (SELECT DISTINCT cluster, snapshot_ts, id AS trx_id, session_id, state AS trx_state FROM trx_snaps),
b AS (
  SELECT cluster, snapshot_ts, current_holding_trx_id AS trx_id, count(DISTINCT trx_id) AS blocked_waiters
  FROM lock_waits WHERE current_holding_trx_id IS NOT NULL GROUP BY ALL),
j AS (
  SELECT s.cluster, s.snapshot_ts, s.instance, s.id AS session_id, s.user,
    regexp_extract(s.host, '^(.*):[^:]*$', 1) AS client_ip, s.db, t.trx_id,
    make_timestamp((t.trx_id >> 18) * 1000) AS trx_start, s.time AS idle_s, t.trx_state
  FROM session_snaps s JOIN t ON s.cluster = t.cluster AND s.snapshot_ts = t.snapshot_ts AND s.id = t.session_id
  WHERE s.command = 'Sleep'),
k AS (SELECT *, CAST(trunc((epoch_us(snapshot_ts) - epoch_us(trx_start)) / 1000000.0) AS BIGINT) AS open_s FROM j)
SELECT k.cluster, k.snapshot_ts, k.instance, k.session_id, k.user, k.client_ip, k.db, k.trx_id, k.trx_start,
  k.open_s, k.idle_s, k.trx_state, coalesce(b.blocked_waiters, 0)::BIGINT AS blocked_waiters,
  'KILL TIDB ' || k.session_id || ';' AS kill_sql
FROM k LEFT JOIN b ON b.cluster = k.cluster AND b.snapshot_ts = k.snapshot_ts AND b.trx_id = k.trx_id
WHERE k.open_s >= 60

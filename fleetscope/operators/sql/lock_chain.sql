WITH 
e AS (SELECT DISTINCT cluster, snapshot_ts, trx_id AS waiter_trx_id, current_holding_trx_id AS holder_trx_id
      FROM lock_waits WHERE current_holding_trx_id IS NOT NULL),
lvl0 AS (
  SELECT e.*, 0 AS level, e.holder_trx_id AS root_holder_trx_id FROM e
  WHERE NOT EXISTS (SELECT 1 FROM lock_waits w WHERE w.cluster = e.cluster AND w.snapshot_ts = e.snapshot_ts AND w.trx_id = e.holder_trx_id))
,
ends AS (
  SELECT t.cluster, t.snapshot_ts, t.id AS trx_id, t.session_id, coalesce(s.instance, t.instance) AS instance,
    s."user", regexp_extract(s.host, '^(.*):[^:]*$', 1) AS client_ip, t.waiting_start_time,
    t.current_sql_digest_text, t.all_sql_digests
  FROM trx_snaps t LEFT JOIN session_snaps s
    ON t.cluster = s.cluster AND t.snapshot_ts = s.snapshot_ts AND t.session_id = s.id),
txt AS (SELECT digest, min(digest_text) AS digest_text FROM stmt_history GROUP BY digest)
SELECT l.cluster, l.snapshot_ts, l.waiter_trx_id, l.holder_trx_id, CAST(l.level AS INTEGER) AS level,
  w.session_id AS waiter_session_id, w.instance AS waiter_instance, w."user" AS waiter_user,
  w.client_ip AS waiter_client_ip, w.current_sql_digest_text AS waiter_sql,
  h.session_id AS holder_session_id, h.instance AS holder_instance, h."user" AS holder_user,
  h.client_ip AS holder_client_ip,
  substr(coalesce(h.current_sql_digest_text, txt.digest_text), 1, 100) AS holder_sql,
  CAST(trunc((epoch_us(l.snapshot_ts) - epoch_us(w.waiting_start_time)) / 1000000.0) AS BIGINT) AS wait_s,
  CASE WHEN l.level = 0 THEN 'root' ELSE 'intermediate' END AS role,
  'KILL TIDB ' || h.session_id || ';' AS kill_sql
FROM lvl0 l
LEFT JOIN ends w ON l.cluster = w.cluster AND l.snapshot_ts = w.snapshot_ts AND l.waiter_trx_id = w.trx_id
LEFT JOIN ends h ON l.cluster = h.cluster AND l.snapshot_ts = h.snapshot_ts AND l.holder_trx_id = h.trx_id
LEFT JOIN txt ON txt.digest = json_extract_string(h.all_sql_digests, '$[0]')

WITH RECURSIVE t AS (SELECT DISTINCT cluster, snapshot_ts, id, session_id FROM trx_snaps),
w AS (SELECT DISTINCT cluster, snapshot_ts, trx_id, current_holding_trx_id AS holder_id FROM lock_waits),
e AS (
  SELECT DISTINCT w.cluster, w.snapshot_ts, a.session_id AS waiter, b.session_id AS holder
  FROM w JOIN t a ON a.cluster = w.cluster AND a.snapshot_ts = w.snapshot_ts AND a.id = w.trx_id
         JOIN t b ON b.cluster = w.cluster AND b.snapshot_ts = w.snapshot_ts AND b.id = w.holder_id
  WHERE a.session_id <> b.session_id),
j AS (SELECT DISTINCT cluster, time AS snapshot_ts, job_id, session_id FROM ops_records WHERE kind = 'mdl_wait'),
b AS (
  SELECT cluster, snapshot_ts, holder AS blocker FROM e UNION SELECT cluster, snapshot_ts, session_id FROM j
  EXCEPT SELECT t.cluster, t.snapshot_ts, t.session_id FROM t JOIN w ON t.cluster = w.cluster AND t.snapshot_ts = w.snapshot_ts AND t.id = w.trx_id),
r AS (
  SELECT cluster, snapshot_ts, blocker, blocker AS session_id FROM b
  UNION
  SELECT r.cluster, r.snapshot_ts, r.blocker, e.waiter
  FROM r JOIN e ON e.cluster = r.cluster AND e.snapshot_ts = r.snapshot_ts AND e.holder = r.session_id),
x AS (SELECT digest, min(digest_text) AS txt FROM stmt_history GROUP BY digest),
o AS (SELECT cluster, snapshot_ts, session_id, CAST(arg_min(all_sql_digests, id) AS VARCHAR[]) AS ds FROM trx_snaps GROUP BY ALL),
p AS (SELECT cluster, snapshot_ts, session_id, unnest(ds) AS digest, generate_subscripts(ds, 1) AS i FROM o),
s AS (SELECT cluster, snapshot_ts, session_id, list(substring(txt, 1, 100) ORDER BY i) AS statements FROM p LEFT JOIN x USING (digest) GROUP BY ALL)
SELECT b.cluster, b.snapshot_ts, b.blocker AS session_id,
  (SELECT count(*) FROM r WHERE r.cluster = b.cluster AND r.snapshot_ts = b.snapshot_ts AND r.blocker = b.blocker AND r.session_id <> b.blocker) AS waiting_sessions,
  (SELECT count(DISTINCT job_id) FROM r JOIN j USING (cluster, snapshot_ts, session_id) WHERE r.cluster = b.cluster AND r.snapshot_ts = b.snapshot_ts AND r.blocker = b.blocker) AS ddl_jobs,
  coalesce(s.statements, []) AS statements
FROM b LEFT JOIN s ON s.cluster = b.cluster AND s.snapshot_ts = b.snapshot_ts AND s.session_id = b.blocker

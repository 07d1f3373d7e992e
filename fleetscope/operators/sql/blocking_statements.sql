-- Per cluster and holder's current statement digest, over the distinct wait-for edges with a
-- known holder: edges, distinct waiting transactions, snapshots, and total and longest whole
-- seconds waited. Idle or unknown holders group under a NULL digest.
WITH e AS (
  SELECT DISTINCT cluster, snapshot_ts, trx_id AS waiter_trx_id, current_holding_trx_id AS holder_trx_id
  FROM lock_waits WHERE current_holding_trx_id IS NOT NULL
), w AS (
  SELECT cluster, snapshot_ts, id, min(waiting_start_time) AS since FROM trx_snaps GROUP BY ALL
), h AS (
  SELECT cluster, snapshot_ts, id,
    min({'d': current_sql_digest, 't': current_sql_digest_text}) AS hs FROM trx_snaps GROUP BY ALL
), j AS (
  SELECT e.cluster, e.snapshot_ts, e.waiter_trx_id, h.hs.d AS holder_digest, h.hs.t AS txt,
    CAST(trunc((epoch_us(e.snapshot_ts) - epoch_us(w.since)) / 1000000.0) AS BIGINT) AS wait_s
  FROM e
  LEFT JOIN w ON w.cluster = e.cluster AND w.snapshot_ts = e.snapshot_ts AND w.id = e.waiter_trx_id
  LEFT JOIN h ON h.cluster = e.cluster AND h.snapshot_ts = e.snapshot_ts AND h.id = e.holder_trx_id
)
SELECT cluster, holder_digest, min(txt) AS holder_sql, count(*) AS wait_edges,
  count(DISTINCT waiter_trx_id) AS waiting_trx, count(DISTINCT snapshot_ts) AS snapshots,
  sum(wait_s)::BIGINT AS sum_wait_s, max(wait_s) AS max_wait_s
FROM j GROUP BY cluster, holder_digest

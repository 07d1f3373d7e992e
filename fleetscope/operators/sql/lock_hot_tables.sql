WITH w AS (SELECT DISTINCT * FROM lock_waits),
k AS (
  SELECT cluster, snapshot_ts, trx_id, key,
    CASE WHEN regexp_matches(upper(key), '^74[0-9A-F]{16}5F(72|69)')
      THEN (('0x' || substr(upper(key), 3, 16))::UBIGINT::HUGEINT - 9223372036854775808)::BIGINT END AS table_id,
    CASE WHEN regexp_matches(upper(key), '^74[0-9A-F]{16}5F72') THEN 'row'
      WHEN regexp_matches(upper(key), '^74[0-9A-F]{16}5F69') THEN 'index' ELSE 'other' END AS key_kind
  FROM w),
t AS (
  SELECT cluster, table_id, count(*) AS waits,
    count(*) FILTER (WHERE key_kind = 'row') AS row_key_waits,
    count(*) FILTER (WHERE key_kind = 'index') AS index_key_waits,
    count(DISTINCT key) AS keys, count(DISTINCT trx_id) AS waiting_trx, count(DISTINCT snapshot_ts) AS snapshots,
    min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen
  FROM k GROUP BY ALL),
pk AS (
  SELECT cluster, table_id, max(n) AS peak_waiting_trx
  FROM (SELECT cluster, table_id, snapshot_ts, count(DISTINCT trx_id) AS n FROM k GROUP BY ALL) GROUP BY ALL),
r AS (
  SELECT t.*, pk.peak_waiting_trx,
    row_number() OVER (PARTITION BY t.cluster ORDER BY t.waits DESC, t.table_id ASC NULLS LAST) AS rank
  FROM t JOIN pk ON t.cluster = pk.cluster AND t.table_id IS NOT DISTINCT FROM pk.table_id)
SELECT cluster, rank, table_id, waits, row_key_waits, index_key_waits, keys, waiting_trx, snapshots,
  peak_waiting_trx, first_seen, last_seen
FROM r WHERE rank <= 20

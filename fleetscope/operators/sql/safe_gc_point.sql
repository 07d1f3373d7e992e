WITH lw AS (
  SELECT cluster, min(TRY_CAST(trim(attrs['max_commit_ts']) AS BIGINT)) FILTER (WHERE attrs['state'] = 'online') AS min_commit_ts
  FROM object_defs WHERE kind = 'drainer' GROUP BY cluster),
lw2 AS (SELECT cluster, min_commit_ts, make_timestamp((min_commit_ts >> 18) * 1000) AS commit_time FROM lw),
g AS (
  SELECT cluster, CAST(trunc((epoch_us(TIMESTAMP '{as_of}') - epoch_us(commit_time)) / 1000000.0) AS BIGINT) AS lag_s FROM lw2),
r AS (SELECT cluster, lag_s, CASE WHEN lag_s + 600 >= 0 AND lag_s + 600 < 86400 THEN lag_s + 600 END AS retention_s FROM g)
SELECT cluster, lag_s, retention_s,
  CASE WHEN retention_s IS NULL THEN NULL
       WHEN retention_s >= 3600 THEN (retention_s // 3600) || 'h' || ((retention_s % 3600) // 60) || 'm' || (retention_s % 60) || 's'
       WHEN retention_s >= 60 THEN (retention_s // 60) || 'm' || (retention_s % 60) || 's'
       ELSE retention_s || 's' END AS retention_text,
  TIMESTAMP '{as_of}' - to_seconds(retention_s + 660) AS check_time
FROM r

WITH lw AS (
  SELECT cluster, min(TRY_CAST(trim(attrs['max_commit_ts']) AS BIGINT)) FILTER (WHERE attrs['state'] = 'online') AS min_commit_ts
  FROM object_defs WHERE kind = 'drainer' GROUP BY cluster),
lw2 AS (SELECT cluster, min_commit_ts, make_timestamp((min_commit_ts >> 18) * 1000) AS commit_time FROM lw)SELECT * FROM lw2

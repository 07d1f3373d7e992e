WITH 
s AS (SELECT *, regexp_extract(host, '^(.*):[^:]*$', 1) AS ip FROM session_snaps),
uc AS (SELECT cluster, snapshot_ts, "user", count(*) AS n FROM s GROUP BY ALL),
ic AS (SELECT cluster, snapshot_ts, ip, count(*) AS n FROM s GROUP BY ALL),
a AS (SELECT * FROM s WHERE command <> 'Sleep'),
gu AS (
  SELECT DISTINCT a.cluster, a.snapshot_ts, a.instance, a.digest, coalesce(a."user", 'NULL') AS name, uc.n
  FROM a JOIN uc ON a.cluster = uc.cluster AND a.snapshot_ts = uc.snapshot_ts AND a."user" IS NOT DISTINCT FROM uc."user"),
gi AS (
  SELECT DISTINCT a.cluster, a.snapshot_ts, a.instance, a.digest, coalesce(a.ip, 'NULL') AS name, ic.n
  FROM a JOIN ic ON a.cluster = ic.cluster AND a.snapshot_ts = ic.snapshot_ts AND a.ip IS NOT DISTINCT FROM ic.ip),
u AS (SELECT cluster, snapshot_ts, instance, digest, string_agg(name || '(' || n || ')', ',' ORDER BY name) AS users FROM gu GROUP BY ALL),
i AS (SELECT cluster, snapshot_ts, instance, digest, string_agg(name || '(' || n || ')', ',' ORDER BY name) AS ips FROM gi GROUP BY ALL),
g AS (
  SELECT cluster, snapshot_ts, instance, digest, count(*) AS active_count, 2 * avg(time) AS est_duration_s,
    sum(time)::BIGINT AS sum_time_s, sum(mem)::BIGINT AS sum_mem, sum(disk)::BIGINT AS sum_disk,
    list(id ORDER BY id) AS session_ids,
    string_agg('KILL TIDB ' || id || ';', ' ' ORDER BY id) AS kill_sql,
    min_by(info, id) FILTER (WHERE info IS NOT NULL) AS sample_sql
  FROM a GROUP BY ALL),
asg AS (
  SELECT g.cluster, g.snapshot_ts, g.instance, g.digest, active_count, est_duration_s, sum_time_s, sum_mem,
    sum_disk, users, ips, session_ids, kill_sql, sample_sql
  FROM g
  JOIN u ON g.cluster = u.cluster AND g.snapshot_ts = u.snapshot_ts AND g.instance = u.instance AND g.digest IS NOT DISTINCT FROM u.digest
  JOIN i ON g.cluster = i.cluster AND g.snapshot_ts = i.snapshot_ts AND g.instance = i.instance AND g.digest IS NOT DISTINCT FROM i.digest)
SELECT * FROM asg

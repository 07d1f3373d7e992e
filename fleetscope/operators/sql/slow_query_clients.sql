-- Slow-log load per client (user, client host) of each cluster over the window: executions,
-- failures, total, mean and peak time, distinct digests, and the share of the cluster's slow time.
-- Internal statements are skipped; exact repeated rows count once.
WITH r AS (
  SELECT DISTINCT * FROM slow_log
  WHERE NOT is_internal
), g AS (
  SELECT cluster, "user", host,
    count(*) AS exec_count,
    count(*) FILTER (WHERE NOT succ) AS fail_count,
    sum(CAST(query_time AS DECIMAL(38,10))) AS s,
    round(CAST(avg(query_time) AS DECIMAL(38,10)), 4)::DOUBLE AS avg_query_time_s,
    max(query_time) AS max_query_time_s,
    count(DISTINCT digest) AS distinct_digests,
    min(time) AS first_time, max(time) AS last_time
  FROM r GROUP BY cluster, "user", host
), t AS (SELECT cluster, sum(s) AS total FROM g GROUP BY cluster)
SELECT g.cluster, g."user", g.host, g.exec_count, g.fail_count,
  round(g.s, 4)::DOUBLE AS sum_query_time_s, g.avg_query_time_s, g.max_query_time_s, g.distinct_digests,
  CASE WHEN t.total <> 0
    THEN round(CAST(100.0 * CAST(g.s AS DOUBLE) / CAST(t.total AS DOUBLE) AS DECIMAL(38,10)), 2)::DOUBLE END
    AS time_share_pct,
  g.first_time, g.last_time
FROM g JOIN t ON g.cluster = t.cluster

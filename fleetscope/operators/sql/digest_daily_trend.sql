WITH d AS (
  SELECT digest, CAST(time AS DATE) AS day, count(*) AS exec_count, count(DISTINCT cluster) AS clusters, sum(query_time) AS total_s
  FROM (SELECT DISTINCT * FROM slow_log WHERE NOT is_internal) GROUP BY ALL)
SELECT d.digest, d.day, d.exec_count, d.clusters, d.total_s, p.total_s AS prev_total_s,
  CASE WHEN p.total_s <> 0 THEN d.total_s / p.total_s END AS change_ratio
FROM d LEFT JOIN d p ON d.digest = p.digest AND d.day = p.day + 1

WITH r AS (
  SELECT DISTINCT * FROM slow_log
  WHERE NOT is_internal AND plan_digest IS NOT NULL),
p AS (
  SELECT cluster, digest, plan_digest, count(*) AS execs,
    round(sum(CAST(query_time AS DECIMAL(38,10))) / count(*), 6)::DOUBLE AS mean_s, max(time) AS last_t
  FROM r GROUP BY ALL HAVING count(*) >= 2),
d AS (
  SELECT cluster, digest, count(*) AS plans,
    arg_min(plan_digest, (mean_s, plan_digest)) AS best_plan_digest, min(mean_s) AS best_mean_s,
    arg_min(execs, (mean_s, plan_digest)) AS best_execs,
    arg_max(plan_digest, (mean_s, plan_digest)) AS worst_plan_digest, max(mean_s) AS worst_mean_s,
    arg_max(execs, (mean_s, plan_digest)) AS worst_execs,
    arg_max(plan_digest, (last_t, plan_digest)) AS latest_plan_digest
  FROM p GROUP BY ALL HAVING count(*) >= 2),
s AS (
  SELECT *, CASE WHEN best_mean_s > 0 THEN round(worst_mean_s / best_mean_s, 2) END AS slowdown FROM d)
SELECT cluster, digest, plans, best_plan_digest, best_mean_s, best_execs, worst_plan_digest, worst_mean_s, worst_execs,
  slowdown, latest_plan_digest, latest_plan_digest = worst_plan_digest AS latest_is_worst
FROM s WHERE slowdown >= 2.0

WITH r AS (
  SELECT DISTINCT * FROM slow_log
  WHERE NOT is_internal
), g AS (
  SELECT cluster, digest, plan_digest,
    count(*) AS exec_count,
    count(*) FILTER (WHERE succ) AS succ_count,
    round(sum(CAST(query_time AS DECIMAL(38,10))), 4)::DOUBLE AS sum_query_time_s,
    round(CAST(avg(query_time) AS DECIMAL(38,10)), 4)::DOUBLE AS avg_query_time_s,
    sum(total_keys)::BIGINT AS sum_total_keys, avg(total_keys) AS avg_total_keys,
    sum(process_keys)::BIGINT AS sum_process_keys, avg(process_keys) AS avg_process_keys,
    min(time) AS first_time, max(time) AS last_time,
    round(CAST(max(mem_max) / 1048576.0 AS DECIMAL(38,10)), 4)::DOUBLE AS max_mem_mib,
    round(CAST(max(disk_max) / 1048576.0 AS DECIMAL(38,10)), 4)::DOUBLE AS max_disk_mib,
    avg(result_rows) AS avg_result_rows, max(result_rows) AS max_result_rows,
    count(*) FILTER (WHERE plan_from_binding) AS binding_count
  FROM r GROUP BY cluster, digest, plan_digest
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY sum_query_time_s DESC,
      digest ASC NULLS FIRST, plan_digest ASC NULLS FIRST) AS rk
  FROM g
), samples AS (
  SELECT cluster, digest, plan_digest, query, plan,
    row_number() OVER (PARTITION BY cluster, digest, plan_digest
                       ORDER BY time DESC, query ASC, plan ASC NULLS FIRST) AS rn
  FROM r
)
SELECT ranked.cluster, ranked.digest, ranked.plan_digest, exec_count, succ_count, sum_query_time_s,
  avg_query_time_s, sum_total_keys, avg_total_keys, sum_process_keys, avg_process_keys, first_time,
  last_time, max_mem_mib, max_disk_mib, avg_result_rows, max_result_rows, binding_count,
  s.query AS sample_query, s.plan AS sample_plan
FROM ranked JOIN samples s
  ON ranked.cluster = s.cluster AND ranked.digest IS NOT DISTINCT FROM s.digest
 AND ranked.plan_digest IS NOT DISTINCT FROM s.plan_digest AND s.rn = 1
WHERE rk <= 35

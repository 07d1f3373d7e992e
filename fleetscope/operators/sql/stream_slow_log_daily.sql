SELECT cluster, CAST(time AS DATE) AS day, digest, plan_digest,
       count(*) AS exec_count, count(*) FILTER (succ) AS succ_count,
       sum(CASE WHEN isnan(query_time) THEN 0 ELSE query_time END) AS sum_query_time_s,
       max(CASE WHEN isnan(query_time) THEN 0 ELSE query_time END) AS max_query_time_s,
       CAST(sum(total_keys) AS BIGINT) AS sum_total_keys, CAST(sum(process_keys) AS BIGINT) AS sum_process_keys,
       max(mem_max) AS max_mem_bytes, max(disk_max) AS max_disk_bytes,
       min(time) AS first_time, max(time) AS last_time
FROM (SELECT DISTINCT * FROM slow_log WHERE NOT is_internal)
GROUP BY ALL

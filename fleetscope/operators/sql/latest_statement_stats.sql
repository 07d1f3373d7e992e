WITH 
lss AS (
  SELECT cluster, instance, digest, plan_digest, first_seen, last_seen, exec_count,
    avg_latency AS avg_latency_ns, avg_processed_keys, avg_result_rows,
    CASE WHEN secs <> 0 THEN exec_count / secs END AS qps
  FROM (
    SELECT *, (epoch_us(last_seen) - epoch_us(first_seen)) // 1000000 AS secs,
      row_number() OVER (PARTITION BY cluster, instance, digest
        ORDER BY first_seen DESC, CASE WHEN summary_kind = 'current' THEN 0 ELSE 1 END,
                 last_seen DESC, plan_digest ASC NULLS FIRST) AS rn
    FROM stmt_history)
  WHERE rn = 1)
SELECT * FROM lss

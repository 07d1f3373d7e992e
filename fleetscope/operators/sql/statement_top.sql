SELECT cluster, instance, summary_begin_time, summary_end_time, digest, plan_digest, stmt_type,
  schema_name, digest_text, exec_count, rank,
  round(CAST(avg_latency / 1e9 AS DECIMAL(38,9)), 3)::DOUBLE AS avg_latency_s,
  round(CAST(max_latency / 1e9 AS DECIMAL(38,9)), 3)::DOUBLE AS max_latency_s,
  round(CAST(sum_latency / 1e9 AS DECIMAL(38,9)), 3)::DOUBLE AS sum_latency_s,
  avg_mem, avg_processed_keys, avg_result_rows
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY cluster, instance, summary_begin_time
      ORDER BY exec_count DESC, digest ASC NULLS FIRST, plan_digest ASC NULLS FIRST,
               summary_kind ASC NULLS FIRST) AS INTEGER) AS rank
  FROM stmt_history WHERE avg_latency >= 50 * 1000000
) WHERE rank <= 30

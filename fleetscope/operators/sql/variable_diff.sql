WITH st AS (
  SELECT cluster, component, name, arg_min(value, (instance, value)) AS value FROM cluster_settings GROUP BY ALL),
w AS (SELECT cluster, name, value FROM st
      WHERE (component = 'global' AND name IN ('wait_timeout', 'interactive_timeout', 'time_zone', 'sql_mode', 'tidb_mem_oom_action', 'tidb_mem_quota_analyze', 'tidb_mem_quota_query', 'tidb_enable_tmp_storage_on_oom', 'tidb_distsql_scan_concurrency', 'tidb_analyze_version', 'tidb_cost_model_version', 'tidb_enable_rate_limit_action', 'tidb_txn_mode', 'tidb_enable_auto_analyze', 'tidb_auto_analyze_ratio', 'tidb_auto_analyze_start_time', 'tidb_auto_analyze_end_time', 'tidb_analyze_skip_column_types'))
         OR (component = 'tidb' AND name = 'new_collations_enabled_on_first_bootstrap')),
p AS (SELECT DISTINCT cluster, pair_id, side FROM table_catalog),
one AS (SELECT p.pair_id, p.side, w.name, w.value FROM w JOIN p ON w.cluster = p.cluster),
d AS (
  SELECT coalesce(s.pair_id, t.pair_id) AS pair_id, coalesce(s.name, t.name) AS name, CASE WHEN t.pair_id IS NULL THEN 'source_only' WHEN s.pair_id IS NULL THEN 'target_only' WHEN NOT (s.value IS NOT DISTINCT FROM t.value) THEN 'different' END AS status, s.value AS source_value, t.value AS target_value
  FROM (SELECT * FROM one WHERE side = 'source') s FULL OUTER JOIN (SELECT * FROM one WHERE side = 'target') t ON s.pair_id = t.pair_id AND s.name = t.name)
SELECT * FROM d WHERE status IS NOT NULL

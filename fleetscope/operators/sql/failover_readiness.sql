WITH f AS (
  SELECT pair_id, 'table' AS kind, concat_ws('.', table_schema, table_name) AS object, status FROM ({sql:table_diff})
  UNION SELECT pair_id, 'index' AS kind, concat_ws('.', table_schema, table_name, key_name) AS object, status FROM ({sql:index_diff})
  UNION SELECT pair_id, 'sequence' AS kind, concat_ws('.', schema_name, object_name) AS object, status FROM ({sql:sequence_diff})
  UNION SELECT pair_id, 'constraint' AS kind, concat_ws('.', table_schema, table_name, key_name) AS object, status FROM ({sql:constraint_diff})
  UNION SELECT pair_id, 'user' AS kind, concat_ws('.', "user", host) AS object, status FROM ({sql:user_diff})
  UNION SELECT pair_id, 'variable' AS kind, concat_ws('.', name) AS object, status FROM ({sql:variable_diff})
  UNION SELECT pair_id, 'binding' AS kind, concat_ws('.', original_sql) AS object, status FROM ({sql:binding_diff})),
p AS (SELECT pair_id, min(cluster) FILTER (side = 'source') AS source, min(cluster) FILTER (side = 'target') AS target FROM table_catalog GROUP BY ALL),
m AS (SELECT cluster, host_ip, max(cpu_cores) AS cores, max(memory_bytes) AS memory FROM fleet_nodes GROUP BY ALL),
c AS (SELECT cluster, sum(cores) AS cores, sum(memory) AS memory FROM m GROUP BY ALL),
v AS (SELECT cluster, list(DISTINCT version ORDER BY version) AS versions FROM fleet_nodes GROUP BY ALL),
l AS (
  SELECT cluster, CAST(trunc((epoch_us((SELECT max(captured_at) FROM object_defs)) - epoch_us(commit_time)) / 1000000.0) AS BIGINT) AS lag_s
  FROM ({sql:consumer_low_watermark}))
SELECT p.pair_id, p.source, p.target,
  (SELECT count(*) FROM f WHERE f.pair_id = p.pair_id) AS differences,
  (SELECT count(*) FROM ({sql:alert_rule_diff}) a WHERE a.pair_id = p.pair_id) AS alert_differences,
  (SELECT count(*) FROM ({sql:placement_violations}) x WHERE x.cluster = p.target) AS placement_findings,
  l.lag_s, vs.versions = vt.versions AS same_versions,
  100 * t.cores / nullif(s.cores, 0) AS cores_pct, 100 * t.memory / nullif(s.memory, 0) AS memory_pct
FROM p LEFT JOIN l ON l.cluster = p.source LEFT JOIN c s ON s.cluster = p.source LEFT JOIN c t ON t.cluster = p.target
LEFT JOIN v vs ON vs.cluster = p.source LEFT JOIN v vt ON vt.cluster = p.target

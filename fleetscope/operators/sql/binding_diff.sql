WITH one AS (
  SELECT pair_id, side, attrs['original_sql'] AS original_sql, max(attrs['bind_sql']) AS bind_sql
  FROM object_defs
  WHERE kind = 'binding' AND attrs['status'] = 'enabled' AND coalesce(attrs['default_db'] <> 'mysql', TRUE)
  GROUP BY ALL),
d AS (
  SELECT coalesce(s.pair_id, t.pair_id) AS pair_id, coalesce(s.original_sql, t.original_sql) AS original_sql, CASE WHEN t.pair_id IS NULL THEN 'source_only' WHEN s.pair_id IS NULL THEN 'target_only' WHEN NOT (s.bind_sql IS NOT DISTINCT FROM t.bind_sql) THEN 'different' END AS status, s.bind_sql AS source_bind_sql, t.bind_sql AS target_bind_sql
  FROM (SELECT * FROM one WHERE side = 'source') s FULL OUTER JOIN (SELECT * FROM one WHERE side = 'target') t ON s.pair_id = t.pair_id AND s.original_sql = t.original_sql)
SELECT * FROM d WHERE status IS NOT NULL

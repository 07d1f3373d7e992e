WITH one AS (
  SELECT pair_id, side, table_schema, table_name,
    arg_max(table_type, (create_time, table_type, pk_type)) AS table_type, arg_max(pk_type, (create_time, table_type, pk_type)) AS pk_type
  FROM table_catalog GROUP BY ALL),
d AS (
  SELECT coalesce(s.pair_id, t.pair_id) AS pair_id, coalesce(s.table_schema, t.table_schema) AS table_schema, coalesce(s.table_name, t.table_name) AS table_name, CASE WHEN t.pair_id IS NULL THEN 'source_only' WHEN s.pair_id IS NULL THEN 'target_only' WHEN NOT (s.table_type IS NOT DISTINCT FROM t.table_type AND s.pk_type IS NOT DISTINCT FROM t.pk_type) THEN 'different' END AS status, s.table_type AS source_table_type, t.table_type AS target_table_type, s.pk_type AS source_pk_type, t.pk_type AS target_pk_type
  FROM (SELECT * FROM one WHERE side = 'source') s FULL OUTER JOIN (SELECT * FROM one WHERE side = 'target') t ON s.pair_id = t.pair_id AND s.table_schema = t.table_schema AND s.table_name = t.table_name)
SELECT * FROM d WHERE status IS NOT NULL

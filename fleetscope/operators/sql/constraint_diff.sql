WITH one AS (
  SELECT pair_id, side, table_schema, table_name, key_name,
    CASE WHEN key_name = 'PRIMARY' THEN 'PRIMARY KEY' ELSE 'UNIQUE' END AS type
  FROM index_catalog GROUP BY pair_id, side, table_schema, table_name, key_name HAVING bool_and(NOT non_unique)),
d AS (
  SELECT coalesce(s.pair_id, t.pair_id) AS pair_id, coalesce(s.table_schema, t.table_schema) AS table_schema, coalesce(s.table_name, t.table_name) AS table_name, coalesce(s.key_name, t.key_name) AS key_name, CASE WHEN t.pair_id IS NULL THEN 'source_only' WHEN s.pair_id IS NULL THEN 'target_only' WHEN NOT (s.type IS NOT DISTINCT FROM t.type) THEN 'different' END AS status, s.type AS source_type, t.type AS target_type
  FROM (SELECT * FROM one WHERE side = 'source') s FULL OUTER JOIN (SELECT * FROM one WHERE side = 'target') t ON s.pair_id = t.pair_id AND s.table_schema = t.table_schema AND s.table_name = t.table_name AND s.key_name = t.key_name)
SELECT * FROM d WHERE status IS NOT NULL

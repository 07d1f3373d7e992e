WITH 
ic AS (
  SELECT cluster, table_schema, table_name, key_name,
    list(column_name ORDER BY seq_in_index, column_name) AS columns,
    first(non_unique ORDER BY seq_in_index, column_name) AS non_unique,
    bool_or(nullable) AS any_nullable
  FROM index_catalog WHERE table_schema NOT IN ('mysql', 'INFORMATION_SCHEMA', 'PERFORMANCE_SCHEMA')
  GROUP BY ALL)
SELECT * FROM ic

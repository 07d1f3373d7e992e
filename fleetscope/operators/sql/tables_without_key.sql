WITH 
base AS (SELECT DISTINCT cluster, table_schema, table_name FROM table_catalog
         WHERE table_type = 'BASE TABLE'
           AND lower(table_schema) NOT IN ('mysql', 'information_schema', 'performance_schema', 'metrics_schema', 'test')),
keyed AS (SELECT DISTINCT cluster, table_schema, table_name FROM (
  SELECT cluster, table_schema, table_name, key_name FROM index_catalog GROUP BY ALL
  HAVING bool_and(NOT non_unique) AND bool_and(NOT nullable))),
nk AS (SELECT * FROM base b WHERE NOT EXISTS (
  SELECT 1 FROM keyed k WHERE k.cluster = b.cluster AND k.table_schema = b.table_schema AND k.table_name = b.table_name))
SELECT *, count(*) OVER (PARTITION BY cluster) AS nokey_count FROM nk

SELECT DISTINCT ON (cluster, table_schema, table_name) cluster, table_schema, table_name, table_type, table_rows,
  round(CAST((coalesce(data_length, 0) + coalesce(index_length, 0)) / 1073741824.0 AS DECIMAL(38,10)), 2)::DOUBLE AS size_gib
FROM table_catalog
WHERE (table_type = 'BASE TABLE' AND (coalesce(data_length, 0) + coalesce(index_length, 0)) / 1073741824.0 > 10)
   OR table_rows > 5000000

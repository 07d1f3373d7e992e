WITH 
ic AS (
  SELECT cluster, table_schema, table_name, key_name,
    list(column_name ORDER BY seq_in_index, column_name) AS columns,
    first(non_unique ORDER BY seq_in_index, column_name) AS non_unique,
    bool_or(nullable) AS any_nullable
  FROM index_catalog WHERE table_schema NOT IN ('mysql', 'INFORMATION_SCHEMA', 'PERFORMANCE_SCHEMA')
  GROUP BY ALL)
,
o AS (SELECT *, length(array_to_string(columns, ',')) AS clen FROM ic),
pairs AS (
  SELECT a.cluster, a.table_schema, a.table_name, a.key_name, a.columns, b.key_name AS covered_by,
    CASE WHEN b.columns[1:len(a.columns)] = a.columns THEN 'DUPLICATE_INDEX' ELSE 'SUSPECTED_DUPLICATE_INDEX' END AS state,
    row_number() OVER (PARTITION BY a.cluster, a.table_schema, a.table_name, a.key_name ORDER BY b.clen, b.key_name) AS rn
  FROM o a JOIN o b ON a.cluster = b.cluster AND a.table_schema = b.table_schema AND a.table_name = b.table_name
   AND (b.clen > a.clen OR (b.clen = a.clen AND b.key_name > a.key_name))
   AND len(b.columns) >= len(a.columns)
   AND list_sort(b.columns[1:len(a.columns)]) = list_sort(a.columns)),
red AS (SELECT cluster, table_schema, table_name, key_name, columns, state, covered_by FROM pairs WHERE rn = 1)
,
t AS (SELECT cluster, table_schema, table_name, count(*) AS index_count, count(*) FILTER (WHERE len(columns) > 5) AS wide_count FROM ic GROUP BY ALL),
r AS (SELECT cluster, table_schema, table_name,
        count(*) FILTER (WHERE state = 'DUPLICATE_INDEX') AS d, count(*) FILTER (WHERE state = 'SUSPECTED_DUPLICATE_INDEX') AS s
      FROM red GROUP BY ALL)
SELECT t.cluster, t.table_schema, t.table_name, index_count, index_count > 5 AS too_many,
  coalesce(d, 0)::BIGINT AS duplicate_count, coalesce(s, 0)::BIGINT AS suspected_count, wide_count::BIGINT AS wide_count
FROM t LEFT JOIN r ON t.cluster = r.cluster AND t.table_schema = r.table_schema AND t.table_name = r.table_name

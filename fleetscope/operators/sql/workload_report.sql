-- The workload report: expensive, top and slow statements in one table, each row its input row
-- plus exec_count, a 16-character digest and the section; slow-log times cut to whole seconds.
WITH expensive AS ({sql:expensive_sql}),
top_statements AS ({sql:statement_top}),
slow AS ({sql:slow_query_digest}),
u AS (
  SELECT *, active_count AS exec_count, 'expensive' AS section FROM expensive
  UNION ALL BY NAME
  SELECT *, 'top' AS section FROM top_statements
  UNION ALL BY NAME
  SELECT * REPLACE (date_trunc('second', first_time) AS first_time, date_trunc('second', last_time) AS last_time),
    'slow' AS section
  FROM slow)
SELECT section, cluster, digest, substr(digest, 1, 16) AS short_digest, exec_count,
  * EXCLUDE (section, cluster, digest, exec_count)
FROM u

-- The lock report: lock chains with the holder's SQL cut to 16 characters, and lock-root
-- stability with the statement that would end each root session, in one table.
WITH chain AS ({sql:lock_chain}),
roots AS ({sql:lock_root_stability}),
u AS (
  SELECT *, substr(holder_sql, 1, 16) AS short_sql, 'chain' AS section FROM chain
  UNION ALL BY NAME
  SELECT *, 'KILL TIDB ' || session_id || ';' AS kill_sql, 'roots' AS section FROM roots)
SELECT section, cluster, kill_sql, * EXCLUDE (section, cluster, kill_sql) FROM u

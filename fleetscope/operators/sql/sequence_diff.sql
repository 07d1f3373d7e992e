WITH seq AS (
  SELECT pair_id, side, schema_name, object_name, captured_at,
    coalesce(TRY_CAST(trim(attrs['cycle']) AS BIGINT), 0) AS cycle,
    coalesce(TRY_CAST(trim(attrs['increment']) AS BIGINT), 1) AS increment,
    coalesce(TRY_CAST(trim(attrs['max_value']) AS BIGINT), 9223372036854775807) AS max_value,
    coalesce(TRY_CAST(trim(attrs['min_value']) AS BIGINT), 1) AS min_value,
    TRY_CAST(trim(attrs['cache']) AS BIGINT) AS cache, TRY_CAST(trim(attrs['cache_value']) AS BIGINT) AS cache_value,
    TRY_CAST(trim(attrs['current_value']) AS BIGINT) AS current_value, attrs['comment'] AS comment
  FROM object_defs WHERE kind = 'sequence'),
one AS (
  SELECT pair_id, side, schema_name, object_name,
    arg_max(increment, (captured_at, increment, min_value, max_value, cycle)) AS increment,
    arg_max(min_value, (captured_at, increment, min_value, max_value, cycle)) AS min_value,
    arg_max(max_value, (captured_at, increment, min_value, max_value, cycle)) AS max_value,
    arg_max(cycle, (captured_at, increment, min_value, max_value, cycle)) AS cycle
  FROM seq GROUP BY ALL),
d AS (
  SELECT coalesce(s.pair_id, t.pair_id) AS pair_id, coalesce(s.schema_name, t.schema_name) AS schema_name, coalesce(s.object_name, t.object_name) AS object_name, CASE WHEN t.pair_id IS NULL THEN 'source_only' WHEN s.pair_id IS NULL THEN 'target_only' WHEN NOT (s.increment IS NOT DISTINCT FROM t.increment AND s.min_value IS NOT DISTINCT FROM t.min_value AND s.max_value IS NOT DISTINCT FROM t.max_value AND s.cycle IS NOT DISTINCT FROM t.cycle) THEN 'different' END AS status, s.increment AS source_increment, t.increment AS target_increment, s.min_value AS source_min_value, t.min_value AS target_min_value, s.max_value AS source_max_value, t.max_value AS target_max_value, s.cycle AS source_cycle, t.cycle AS target_cycle
  FROM (SELECT * FROM one WHERE side = 'source') s FULL OUTER JOIN (SELECT * FROM one WHERE side = 'target') t ON s.pair_id = t.pair_id AND s.schema_name = t.schema_name AND s.object_name = t.object_name)
SELECT * FROM d WHERE status IS NOT NULL

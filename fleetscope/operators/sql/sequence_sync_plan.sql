WITH seq AS (
  SELECT pair_id, side, schema_name, object_name, captured_at,
    coalesce(TRY_CAST(trim(attrs['cycle']) AS BIGINT), 0) AS cycle,
    coalesce(TRY_CAST(trim(attrs['increment']) AS BIGINT), 1) AS increment,
    coalesce(TRY_CAST(trim(attrs['max_value']) AS BIGINT), 9223372036854775807) AS max_value,
    coalesce(TRY_CAST(trim(attrs['min_value']) AS BIGINT), 1) AS min_value,
    TRY_CAST(trim(attrs['cache']) AS BIGINT) AS cache, TRY_CAST(trim(attrs['cache_value']) AS BIGINT) AS cache_value,
    TRY_CAST(trim(attrs['current_value']) AS BIGINT) AS current_value, attrs['comment'] AS comment
  FROM object_defs WHERE kind = 'sequence'),
src AS (
  SELECT pair_id, schema_name, object_name,
    arg_max(increment, (captured_at, increment, min_value, max_value, cycle, cache, cache_value, current_value, comment)) AS increment,
    arg_max(min_value, (captured_at, increment, min_value, max_value, cycle, cache, cache_value, current_value, comment)) AS min_value,
    arg_max(max_value, (captured_at, increment, min_value, max_value, cycle, cache, cache_value, current_value, comment)) AS max_value,
    arg_max(cycle, (captured_at, increment, min_value, max_value, cycle, cache, cache_value, current_value, comment)) AS cycle,
    arg_max(cache, (captured_at, increment, min_value, max_value, cycle, cache, cache_value, current_value, comment)) AS cache,
    arg_max(cache_value, (captured_at, increment, min_value, max_value, cycle, cache, cache_value, current_value, comment)) AS cache_value,
    arg_max(current_value, (captured_at, increment, min_value, max_value, cycle, cache, cache_value, current_value, comment)) AS current_value,
    arg_max(comment, (captured_at, increment, min_value, max_value, cycle, cache, cache_value, current_value, comment)) AS comment
  FROM seq WHERE side = 'source' GROUP BY ALL),
tgt AS (SELECT DISTINCT pair_id, schema_name, object_name FROM seq WHERE side = 'target'),
j AS (
  SELECT src.*, tgt.pair_id IS NOT NULL AS has,
    CASE WHEN current_value IS NOT NULL AND current_value <= 9223372036854775807 - 10000 THEN current_value + 10000 END AS next_value,
    '`' || replace(src.schema_name, '`', '``') || '`.`' || replace(src.object_name, '`', '``') || '`' AS qn
  FROM src LEFT JOIN tgt ON src.pair_id = tgt.pair_id AND src.schema_name = tgt.schema_name AND src.object_name = tgt.object_name)
SELECT pair_id, schema_name, object_name, CASE WHEN has THEN 'setval' ELSE 'create' END AS action, next_value,
  next_value > max_value AS exceeds_max,
  CASE WHEN has THEN 'SELECT SETVAL(' || qn || ', ' || next_value || ');'
  ELSE 'DROP SEQUENCE IF EXISTS ' || qn || '; ' || concat_ws(' ', 'CREATE SEQUENCE', qn,
    'START WITH ' || next_value, 'MINVALUE ' || min_value, 'MAXVALUE ' || max_value, 'INCREMENT BY ' || increment,
    CASE WHEN cache = 1 THEN 'CACHE ' || coalesce(cache_value, 1000) ELSE 'NOCACHE' END,
    CASE WHEN cycle <> 0 THEN 'CYCLE' ELSE 'NOCYCLE' END,
    'COMMENT=''' || replace(coalesce(comment, ''), '''', '''''') || ''';') END AS ddl
FROM j

WITH u AS (
  SELECT pair_id, side, attrs['user'] AS "user", attrs['host'] AS host, captured_at, attrs['authentication_string'] AS authentication_string,
    CASE WHEN json_valid(attrs['grants']) AND json_type(attrs['grants']) = 'ARRAY'
       THEN CAST(from_json(attrs['grants'], '["VARCHAR"]') AS VARCHAR[]) ELSE CAST([] AS VARCHAR[]) END AS grants
  FROM object_defs WHERE kind = 'user'),
f AS (
  SELECT pair_id, side, "user", host, captured_at, authentication_string,
    md5(array_to_string(list_sort(grants), ';')) AS grants_md5,
    list_bool_or(list_transform(grants, lambda g: contains(g, 'RESTRICTED_REPLICA_WRITER_ADMIN'))) AS privileged
  FROM u),
one AS (
  SELECT pair_id, side, "user", host,
    arg_max(authentication_string, (captured_at, authentication_string, grants_md5, privileged)) AS authentication_string,
    arg_max(grants_md5, (captured_at, authentication_string, grants_md5, privileged)) AS grants_md5,
    arg_max(privileged, (captured_at, authentication_string, grants_md5, privileged)) AS privileged
  FROM f GROUP BY ALL),
d AS (
  SELECT coalesce(s.pair_id, t.pair_id) AS pair_id, coalesce(s."user", t."user") AS "user", coalesce(s.host, t.host) AS host, CASE WHEN t.pair_id IS NULL THEN 'source_only' WHEN s.pair_id IS NULL THEN 'target_only' WHEN NOT (s.authentication_string IS NOT DISTINCT FROM t.authentication_string AND s.grants_md5 IS NOT DISTINCT FROM t.grants_md5 AND s.privileged IS NOT DISTINCT FROM t.privileged) THEN 'different' END AS status, s.authentication_string AS source_authentication_string, t.authentication_string AS target_authentication_string, s.grants_md5 AS source_grants_md5, t.grants_md5 AS target_grants_md5, s.privileged AS source_privileged, t.privileged AS target_privileged
  FROM (SELECT * FROM one WHERE side = 'source') s FULL OUTER JOIN (SELECT * FROM one WHERE side = 'target') t ON s.pair_id = t.pair_id AND s."user" = t."user" AND s.host = t.host)

SELECT pair_id, "user", host, status, source_grants_md5, target_grants_md5, source_privileged, target_privileged,
  CASE WHEN status = 'different' THEN NOT (source_authentication_string IS NOT DISTINCT FROM target_authentication_string) END AS password_differs
FROM d WHERE status IS NOT NULL

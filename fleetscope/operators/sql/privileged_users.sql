SELECT DISTINCT pair_id, side, attrs['user'] AS "user", attrs['host'] AS host FROM object_defs
WHERE kind = 'user' AND list_bool_or(list_transform(CASE WHEN json_valid(attrs['grants']) AND json_type(attrs['grants']) = 'ARRAY'
       THEN CAST(from_json(attrs['grants'], '["VARCHAR"]') AS VARCHAR[]) ELSE CAST([] AS VARCHAR[]) END, lambda g: contains(g, 'RESTRICTED_REPLICA_WRITER_ADMIN')))

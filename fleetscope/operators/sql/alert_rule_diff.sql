WITH r AS (
  SELECT pair_id, side, schema_name AS file, object_name AS alert, TRY_CAST(trim(attrs['position']) AS BIGINT) AS position,
    attrs['expr'] AS expr, attrs['for'] AS "for"
  FROM object_defs WHERE kind = 'alert_rule'),
one AS (
  SELECT pair_id, side, file, alert, arg_min(expr, (position, expr, "for")) AS expr, arg_min("for", (position, expr, "for")) AS "for"
  FROM r GROUP BY ALL)
SELECT coalesce(s.pair_id, t.pair_id) AS pair_id, coalesce(s.file, t.file) AS file, coalesce(s.alert, t.alert) AS alert,
  CASE WHEN t.pair_id IS NULL THEN 'source_only' WHEN s.pair_id IS NULL THEN 'target_only' ELSE 'different' END AS status,
  s.expr AS source_expr, t.expr AS target_expr, s."for" AS source_for, t."for" AS target_for
FROM (SELECT * FROM one WHERE side = 'source') s FULL OUTER JOIN (SELECT * FROM one WHERE side = 'target') t
  ON s.pair_id = t.pair_id AND s.file IS NOT DISTINCT FROM t.file AND s.alert IS NOT DISTINCT FROM t.alert
WHERE s.pair_id IS NULL OR t.pair_id IS NULL
   OR NOT (regexp_replace(s.expr, '[\s\x0b\x{85}\p{Z}]+', '', 'g') IS NOT DISTINCT FROM regexp_replace(t.expr, '[\s\x0b\x{85}\p{Z}]+', '', 'g'))
   OR NOT (s."for" IS NOT DISTINCT FROM t."for")

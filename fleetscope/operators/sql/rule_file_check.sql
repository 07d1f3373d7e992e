WITH f AS (
  SELECT DISTINCT pair_id, side, schema_name AS file FROM object_defs WHERE kind = 'alert_rule' AND schema_name IN ('tikv.rules.yml', 'tidb.rules.yml', 'blacker.rules.yml', 'ticdc.rules.yml', 'pd.rules.yml', 'node.rules.yml', 'tiflash.rules.yml'))
SELECT pair_id, file, min(side) AS present_on FROM f GROUP BY pair_id, file HAVING count(DISTINCT side) = 1

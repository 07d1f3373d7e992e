WITH st AS (SELECT cluster, component, name, arg_min(value, (instance, value)) AS value FROM cluster_settings GROUP BY ALL),
pol0 AS (
  SELECT cluster,
    min(TRY_CAST(trim(value) AS BIGINT)) FILTER (WHERE name = 'replication.max-replicas') AS max_replicas,
    min(value) FILTER (WHERE name = 'replication.location-labels') AS labels_text,
    min(trim(value)) FILTER (WHERE name = 'replication.isolation-level') AS isolation_level
  FROM st WHERE component = 'pd' GROUP BY cluster),
pol AS (
  SELECT c.cluster, coalesce(p.max_replicas, 3) AS max_replicas,
    list_filter(list_transform(string_split(coalesce(p.labels_text, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS location_labels,
    p.isolation_level
  FROM (SELECT DISTINCT cluster FROM fleet_nodes) c LEFT JOIN pol0 p ON c.cluster = p.cluster),spread AS (
  SELECT g.cluster, g.role, g.observed,
    CAST(CASE WHEN g.role = 'tidb' THEN 2 WHEN g.role = 'pd' THEN 3 ELSE pol.max_replicas END AS BIGINT) AS "limit"
  FROM (SELECT cluster, role, count(DISTINCT physical_host) AS observed FROM fleet_nodes
        WHERE role IN ('tidb', 'pd', 'tikv') GROUP BY ALL) g
  LEFT JOIN pol ON g.cluster = pol.cluster),
sp AS (SELECT * FROM spread WHERE observed < "limit")SELECT * FROM sp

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
  FROM (SELECT DISTINCT cluster FROM fleet_nodes) c LEFT JOIN pol0 p ON c.cluster = p.cluster),kv AS (
  SELECT n.cluster, n.instance, n.physical_host, n.labels, pol.location_labels, pol.isolation_level,
    map_contains(n.labels, pol.isolation_level) AS has_level,
    CASE WHEN n.physical_host IS NULL THEN FALSE
         ELSE count(*) OVER (PARTITION BY n.cluster, n.physical_host) > 1 END AS shared
  FROM fleet_nodes n JOIN pol ON n.cluster = pol.cluster
  WHERE n.role = 'tikv' AND pol.isolation_level IS NOT NULL AND pol.isolation_level <> ''),
fl AS (SELECT cluster, bool_or(NOT has_level) AS lacking FROM kv GROUP BY cluster),
k2 AS (SELECT kv.*, fl.lacking, list_contains(location_labels, isolation_level) AS in_labels FROM kv JOIN fl ON kv.cluster = fl.cluster),
iso AS (
  SELECT cluster, 'unlabelled_shared_host' AS rule, physical_host, instance FROM k2 WHERE lacking AND NOT has_level AND shared
  UNION ALL
  SELECT DISTINCT cluster, 'level_not_location_label', NULL::VARCHAR, NULL::VARCHAR FROM k2 WHERE NOT lacking AND NOT in_labels
  UNION ALL
  SELECT cluster, 'host_label_conflict', physical_host, NULL::VARCHAR FROM (
    SELECT cluster, physical_host,
      count(DISTINCT CAST(list_transform(location_labels[1:list_position(location_labels, isolation_level)], lambda l: labels[l]) AS VARCHAR)) AS variants
    FROM k2 WHERE NOT lacking AND in_labels AND physical_host IS NOT NULL GROUP BY ALL) WHERE variants > 1)SELECT * FROM iso

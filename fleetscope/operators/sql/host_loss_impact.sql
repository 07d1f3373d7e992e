WITH n AS (SELECT DISTINCT cluster, instance, role, physical_host FROM fleet_nodes),
h AS (SELECT DISTINCT cluster, physical_host FROM n WHERE physical_host IS NOT NULL),
v AS (SELECT DISTINCT cluster, region_id, peer_id, on_store_id FROM storage_listing WHERE kind = 'peer' AND role IS DISTINCT FROM 1),
s AS (SELECT cluster, store_id, min(address) AS instance FROM storage_listing WHERE kind = 'store' GROUP BY ALL),
placed AS (
  SELECT v.*, n.physical_host FROM v LEFT JOIN s ON s.cluster = v.cluster AND s.store_id = v.on_store_id
  LEFT JOIN n ON n.cluster = s.cluster AND n.instance = s.instance),
lost AS (
  SELECT h.cluster, h.physical_host, region_id FROM h JOIN placed ON placed.cluster = h.cluster
  GROUP BY ALL HAVING count(*) FILTER (placed.physical_host = h.physical_host) > 0
    AND 2 * count(*) FILTER (placed.physical_host IS DISTINCT FROM h.physical_host) <= count(*)),
t AS (SELECT DISTINCT cluster, region_id, db_name || '.' || table_name AS name FROM storage_listing WHERE kind = 'table_region')
SELECT h.cluster, h.physical_host,
  (SELECT count(*) FROM n WHERE n.cluster = h.cluster AND role = 'tidb' AND n.physical_host IS DISTINCT FROM h.physical_host) AS sql_servers_left,
  EXISTS (SELECT 1 FROM n WHERE n.cluster = h.cluster AND role = 'pd' AND n.physical_host = h.physical_host)
    AND (SELECT 2 * count(*) FILTER (n.physical_host IS DISTINCT FROM h.physical_host) <= count(*) FROM n WHERE n.cluster = h.cluster AND role = 'pd') AS coordinators_lost,
  (SELECT count(*) FROM lost l WHERE l.cluster = h.cluster AND l.physical_host = h.physical_host) AS regions_lost,
  coalesce((SELECT list(DISTINCT name ORDER BY name) FROM lost l JOIN t USING (cluster, region_id) WHERE l.cluster = h.cluster AND l.physical_host = h.physical_host), []) AS tables_lost
FROM h

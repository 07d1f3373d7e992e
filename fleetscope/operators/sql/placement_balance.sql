WITH ph AS (SELECT cluster, role, physical_host, count(*) AS observed FROM fleet_nodes
        WHERE role IN ('tidb', 'tikv', 'pd') AND physical_host IS NOT NULL GROUP BY ALL),
pr AS (SELECT cluster, role, sum(observed) AS procs, count(*) AS hosts FROM ph GROUP BY ALL),
bal AS (
  SELECT ph.cluster, ph.role, ph.physical_host, ph.observed,
    CAST(CASE WHEN ph.role = 'pd' THEN 1 ELSE floor(pr.procs / pr.hosts) + 1 END AS BIGINT) AS "limit"
  FROM ph JOIN pr ON ph.cluster = pr.cluster AND ph.role = pr.role),
ba AS (SELECT * FROM bal WHERE observed > "limit")SELECT * FROM ba

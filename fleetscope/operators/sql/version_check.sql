WITH v AS (SELECT cluster, list_sort(list(DISTINCT version)) AS versions FROM fleet_nodes GROUP BY cluster),
h AS (SELECT cluster, role, list_sort(list(DISTINCT git_hash)) AS git_hashes FROM fleet_nodes GROUP BY ALL)
SELECT h.cluster, h.role, v.versions, h.git_hashes, len(v.versions) > 1 AS mixed_version, len(h.git_hashes) > 1 AS mixed_build
FROM h JOIN v ON h.cluster = v.cluster

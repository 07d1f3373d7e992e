WITH 
rc AS (SELECT cluster, host_ip, role, count(*) AS n FROM fleet_nodes GROUP BY ALL),
roles AS (SELECT cluster, host_ip, string_agg(role || '(' || n || ')', ',' ORDER BY role) AS roles, sum(n)::BIGINT AS node_count FROM rc GROUP BY ALL)
,
hw AS (SELECT cluster, host_ip, min(hostname) AS hostname, max(cpu_cores) AS cpu_cores, min(cpu_arch) AS cpu_arch,
  round(CAST(max(memory_bytes) / 1073741824.0 AS DECIMAL(38,10)), 1)::DOUBLE AS memory_gib FROM fleet_nodes GROUP BY ALL)
SELECT hw.cluster, hw.host_ip, hostname, cpu_cores, cpu_arch, memory_gib, roles
FROM hw JOIN roles ON hw.cluster = roles.cluster AND hw.host_ip = roles.host_ip

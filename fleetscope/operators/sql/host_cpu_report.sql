WITH 
idle AS (
  SELECT cluster, split_part(instance, ':', 1) AS host_ip, arg_max(value, (time, value)) AS idle FROM metric_samples
  WHERE metric = 'node_cpu_usage' AND mode = 'idle' AND value IS NOT NULL
    AND time <= TIMESTAMP '{as_of}' AND time > TIMESTAMP '{as_of}' - INTERVAL 5 MINUTE
  GROUP BY ALL),
hr AS (SELECT cluster, host_ip, min(hostname) AS hostname, string_agg(role, ',' ORDER BY role, instance) AS role_list
       FROM fleet_nodes GROUP BY ALL),
cpu AS (SELECT idle.cluster, idle.host_ip, hr.hostname, round(CAST(100 - idle AS DECIMAL(38,10)), 2)::DOUBLE AS busy_pct, hr.role_list
        FROM idle JOIN hr ON idle.cluster = hr.cluster AND idle.host_ip = hr.host_ip)
,
rc AS (SELECT cluster, host_ip, role, count(*) AS n FROM fleet_nodes GROUP BY ALL),
roles AS (SELECT cluster, host_ip, string_agg(role || '(' || n || ')', ',' ORDER BY role) AS roles, sum(n)::BIGINT AS node_count FROM rc GROUP BY ALL)
,
hw AS (SELECT cluster, host_ip, min(hostname) AS hostname, max(cpu_cores) AS cpu_cores,
  round(CAST(max(memory_bytes) / 1073741824.0 AS DECIMAL(38,10)), 1)::DOUBLE AS memory_gib FROM fleet_nodes GROUP BY ALL)
SELECT hw.cluster, hw.host_ip, hw.hostname, hw.cpu_cores, hw.memory_gib, roles.roles, cpu.busy_pct
FROM hw JOIN roles ON hw.cluster = roles.cluster AND hw.host_ip = roles.host_ip
JOIN cpu ON hw.cluster = cpu.cluster AND hw.host_ip = cpu.host_ip

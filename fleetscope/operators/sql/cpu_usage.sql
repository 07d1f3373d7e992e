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
SELECT * FROM cpu

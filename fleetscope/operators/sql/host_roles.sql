WITH 
rc AS (SELECT cluster, host_ip, role, count(*) AS n FROM fleet_nodes GROUP BY ALL),
roles AS (SELECT cluster, host_ip, string_agg(role || '(' || n || ')', ',' ORDER BY role) AS roles, sum(n)::BIGINT AS node_count FROM rc GROUP BY ALL)
SELECT * FROM roles

SELECT cluster, role, instance, status_address, version, git_hash, start_time,
  CAST(trunc((epoch_us(TIMESTAMP '{as_of}') - epoch_us(start_time)) / 1000000.0) AS BIGINT) AS uptime_s, server_id
FROM fleet_nodes

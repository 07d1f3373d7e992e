SELECT cluster, time, round(sum(CAST(value AS DECIMAL(38,10))), 2)::DOUBLE AS qps FROM (
  SELECT DISTINCT * FROM metric_samples
  WHERE metric = 'tidb_qps' AND type IN ('Query', 'StmtExecute', 'StmtPrepare', 'StmtFetch', 'StmtSendLongData')
    AND time <= TIMESTAMP '{as_of}' AND time > TIMESTAMP '{as_of}' - INTERVAL 60 MINUTE)
GROUP BY cluster, time HAVING sum(value) IS NOT NULL

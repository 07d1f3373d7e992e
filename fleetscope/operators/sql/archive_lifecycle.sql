WITH f AS (
  SELECT DISTINCT *, CAST(floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(mtime)) / 86400000000.0) AS BIGINT) AS age_days
  FROM archive_files WHERE file_kind IN ('snapshot_log', 'stats'))
SELECT cluster, host, path, age_days,
  CASE WHEN age_days > 15 THEN 'delete'
       WHEN file_kind = 'snapshot_log' AND NOT ends_with(path, '.gz') AND age_days > 1 THEN 'compress'
       ELSE 'keep' END AS action
FROM f

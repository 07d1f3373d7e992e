SELECT DISTINCT cluster, host, mount, path, size, mtime FROM archive_files
WHERE size > 0 AND regexp_matches(path, 'binlog-[0-9]+')

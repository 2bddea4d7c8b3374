SELECT path, count(*) AS count FROM requests GROUP BY path ORDER BY count DESC, path LIMIT 10

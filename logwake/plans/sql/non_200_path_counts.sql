SELECT path, count(*) AS count FROM requests WHERE status <> 200 GROUP BY path

SELECT path, count(*) AS count FROM requests GROUP BY path

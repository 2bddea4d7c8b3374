SELECT path, count(*) AS count
FROM requests
WHERE status = 404
GROUP BY path
ORDER BY count DESC, path
LIMIT 20

SELECT host, count(*) AS count
FROM requests
WHERE status = 404
GROUP BY host
ORDER BY count DESC, host NULLS FIRST
LIMIT 25

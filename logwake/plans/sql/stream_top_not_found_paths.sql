SELECT (row_number() OVER (ORDER BY count(*) DESC, path))::INTEGER AS rank, path, count(*) AS count
FROM feed_requests
WHERE status = 404
GROUP BY path
QUALIFY rank <= 20

SELECT line_id, server, "time", file, file_id
FROM feed_requests JOIN versions_online USING (origin, line_id)
WHERE status = 404

SELECT line_id, p.host, p.path, p.status, p.content_size, "time"
FROM parsed p JOIN requests USING (line_id)

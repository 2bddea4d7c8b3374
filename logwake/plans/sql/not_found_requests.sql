SELECT line_id, host, path, status, content_size, "time" FROM requests WHERE status = 404

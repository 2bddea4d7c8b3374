SELECT line_id, host, "timestamp", path, status, content_size FROM requests

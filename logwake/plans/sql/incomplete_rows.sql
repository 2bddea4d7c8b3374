SELECT line_id, host, "timestamp", path, status, content_size
FROM parsed
WHERE host IS NULL OR "timestamp" IS NULL OR status IS NULL OR content_size IS NULL

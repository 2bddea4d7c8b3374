SELECT path, file_id, media_type, size_bytes
FROM site_files
WHERE removed_at IS NULL
    AND path NOT IN (SELECT file FROM requests WHERE status BETWEEN 200 AND 399)
QUALIFY file_id = max(file_id) OVER (PARTITION BY path)

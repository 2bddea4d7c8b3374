SELECT file,
    count(*) AS transfers,
    count(*) FILTER (content_size < size_bytes) AS aborted,
    (sum(size_bytes - content_size) FILTER (content_size < size_bytes))::BIGINT AS missing_bytes
FROM requests JOIN versions_online USING (origin, line_id)
WHERE status = 200 AND content_size > 0 AND size_bytes IS NOT NULL
GROUP BY file
HAVING aborted > 0

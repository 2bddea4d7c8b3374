SELECT host,
    min("time") AS first_seen,
    max("time") AS last_seen,
    count(*) AS requests,
    count(*) FILTER (status = 404) AS not_found,
    sum(content_size)::BIGINT AS bytes,
    count(DISTINCT date) AS active_days,
    last(path ORDER BY "time", line_id) AS last_path
FROM archive_and_new_requests
WHERE host IS NOT NULL AND date IS NOT NULL
GROUP BY host

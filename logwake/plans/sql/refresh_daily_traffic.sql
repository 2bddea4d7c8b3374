SELECT date,
    count(*) AS requests,
    count(DISTINCT host) AS unique_hosts,
    count(*) FILTER (status = 404) AS not_found,
    sum(content_size)::BIGINT AS bytes,
    count(*) FILTER (origin = 'feed') AS added
FROM archive_and_new_requests
WHERE date IS NOT NULL
GROUP BY date

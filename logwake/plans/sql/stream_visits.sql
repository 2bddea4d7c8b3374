SELECT host,
    min("time") AS started_at,
    max("time") AS ended_at,
    count(*) AS requests,
    count(*) FILTER (status = 404) AS not_found,
    sum(content_size)::BIGINT AS bytes
FROM visit_requests
WHERE origin = 'feed'
GROUP BY host, visit_no

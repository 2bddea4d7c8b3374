SELECT host, visit_no,
    min("time") AS started_at,
    max("time") AS ended_at,
    count(*) AS requests,
    sum(content_size)::BIGINT AS bytes,
    count(*) FILTER (is_view) AS page_views,
    arg_min(file, place) FILTER (is_view) AS entry_page,
    arg_max(file, place) FILTER (is_view) AS exit_page
FROM visit_requests
WHERE origin = 'archive'
GROUP BY host, visit_no

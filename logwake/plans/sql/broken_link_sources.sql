WITH history AS (FROM visit_requests WHERE origin = 'archive')
SELECT if(epoch(failure."time" - seen."time") <= 60, seen.file, NULL) AS source_page,
    failure.path,
    count(*) AS not_found,
    count(DISTINCT failure.host) AS unique_hosts,
    max(failure."time") AS last_seen
FROM (FROM history WHERE status = 404) failure
ASOF LEFT JOIN (FROM history WHERE is_view) seen
    ON seen.host = failure.host AND seen.place < failure.place
GROUP BY 1, 2

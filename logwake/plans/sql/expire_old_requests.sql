SELECT date, path, status,
    if("time" >= TIMESTAMP '2024-04-01', 'detail', 'summary') AS tier,
    count(*) AS requests,
    sum(content_size)::BIGINT AS bytes,
    if(tier = 'detail', count(DISTINCT host), NULL) AS unique_hosts
FROM archive_and_new_requests
GROUP BY date, path, status, tier

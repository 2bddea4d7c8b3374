SELECT date,
    count(*) AS requests,
    count(DISTINCT host) AS unique_hosts,
    count(*) / nullif(unique_hosts, 0) AS avg_requests
FROM feed_requests
WHERE date IS NOT NULL
GROUP BY date

SELECT day(date)::INTEGER AS day,
    count(*) AS requests,
    count(DISTINCT host) AS unique_hosts,
    count(*) / nullif(unique_hosts, 0) AS avg_requests,
    count(*) // nullif(unique_hosts, 0) AS avg_requests_int
FROM requests
GROUP BY 1

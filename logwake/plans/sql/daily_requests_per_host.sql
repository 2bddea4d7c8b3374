SELECT day(date)::INTEGER AS day,
    count(*) / nullif(count(DISTINCT host), 0) AS avg_requests,
    count(*) // nullif(count(DISTINCT host), 0) AS avg_requests_int
FROM requests
GROUP BY 1

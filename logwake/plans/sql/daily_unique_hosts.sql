SELECT day(date)::INTEGER AS day, count(DISTINCT host) AS count
FROM requests
WHERE host IS NOT NULL
GROUP BY 1

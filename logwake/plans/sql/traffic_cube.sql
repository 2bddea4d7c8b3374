SELECT server, weekday, hour,
    count(*) AS requests,
    sum(content_size)::BIGINT AS bytes,
    count(DISTINCT host) AS unique_hosts
FROM (SELECT *, isodow(date)::INTEGER AS weekday, hour("time")::INTEGER AS hour FROM requests)
WHERE date IS NOT NULL
GROUP BY CUBE (server, weekday, hour)
HAVING count(*) > 0

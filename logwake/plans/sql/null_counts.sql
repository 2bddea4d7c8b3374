SELECT count(*) - count(host) AS host,
    count(*) - count("timestamp") AS "timestamp",
    count(*) - count(path) AS path,
    count(*) - count(status) AS status,
    count(*) - count(content_size) AS content_size
FROM parsed

SELECT count(*) AS count,
    avg(content_size) AS mean,
    stddev_samp(content_size) AS stddev,
    min(content_size) AS min,
    max(content_size) AS max
FROM requests

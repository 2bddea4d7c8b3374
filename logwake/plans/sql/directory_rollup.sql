WITH pieces AS (SELECT *, string_split(file, '/') AS parts FROM requests WHERE file LIKE '/%'),
levels AS (SELECT *, unnest(range(len(parts) - 1))::INTEGER AS depth FROM pieces)
SELECT array_to_string(parts[:depth + 1], '/') || '/' AS directory,
    depth,
    count(*) AS requests,
    count(*) FILTER (status = 404) AS not_found,
    sum(content_size)::BIGINT AS bytes,
    count(DISTINCT host) AS unique_hosts
FROM levels
GROUP BY 1, 2

WITH folded AS (
    SELECT *, translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM requests
    WHERE host IS NOT NULL
)
SELECT CASE
        WHEN contains(name, ':') OR regexp_full_match(name, '[0-9.]+') THEN '(address)'
        WHEN NOT contains(name, '.') THEN '(local)'
        ELSE array_to_string(string_split(name, '.')[-2:], '.')
    END AS domain,
    count(DISTINCT name) AS unique_hosts,
    count(*) AS requests,
    count(*) FILTER (status = 404) AS not_found,
    sum(content_size)::BIGINT AS bytes
FROM folded
GROUP BY 1

WITH pieces AS (
    SELECT host, file, unnest(string_split(path[length(file) + 2:], '&')) AS piece FROM requests
),
pairs AS (
    SELECT *, split_part(piece, '=', 1) AS name, piece[length(name) + 2:] AS written
    FROM pieces
    WHERE piece <> ''
)
SELECT file, name,
    CASE WHEN regexp_full_match(written, '([^%]|%[0-9A-Fa-f]{2})*')
        THEN coalesce(try(url_decode(replace(written, '+', ' '))), written)
        ELSE written
    END AS argument,
    count(*) AS uses,
    count(DISTINCT host) AS unique_hosts
FROM pairs
GROUP BY 1, 2, 3

WITH responses AS (
    SELECT *, status = 200 AND content_size > 0 AS is_sent,
        row_number() OVER (PARTITION BY host, path, date, status, content_size) > 1 AS is_repeat
    FROM requests
    WHERE status IN (200, 304) AND host IS NOT NULL AND date IS NOT NULL
)
SELECT translate(
        regexp_extract(file, '\.([^./]*)$', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS extension,
    count(*) FILTER (is_sent) AS sent,
    count(*) FILTER (status = 304) AS not_modified,
    count(*) FILTER (is_sent AND is_repeat) AS resent,
    sum(if(is_sent AND is_repeat, content_size, 0))::BIGINT AS resent_bytes
FROM responses
GROUP BY 1

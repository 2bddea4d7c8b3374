SELECT translate(
        regexp_extract(file, '\.([^./]*)$', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS extension,
    count(*) AS requests,
    sum(content_size)::BIGINT AS bytes,
    list(content_size ORDER BY content_size)[(count(*) * 50 + 99) // 100] AS p50,
    list(content_size ORDER BY content_size)[(count(*) * 90 + 99) // 100] AS p90,
    list(content_size ORDER BY content_size)[(count(*) * 99 + 99) // 100] AS p99
FROM requests
WHERE status = 200
GROUP BY 1

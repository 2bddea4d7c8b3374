SELECT count(*) AS lines,
    count(*) - count(value) AS null_lines,
    count(*) FILTER (NOT regexp_matches(value, '[0-9]$')) AS lines_without_size,
    count(*) - count(host) AS null_host,
    count(*) - count("timestamp") AS null_timestamp,
    count(*) - count(path) AS null_path,
    count(*) - count(status) AS null_status,
    count(*) - count(content_size) AS null_content_size,
    count(*) FILTER (
        host IS NULL OR "timestamp" IS NULL OR status IS NULL OR content_size IS NULL
    ) AS incomplete_rows,
    (SELECT count(*) FROM requests WHERE content_size IS NULL) AS null_size_after_fill,
    (SELECT count(*) FROM requests WHERE "time" IS NULL) AS null_time
FROM parsed

-- The tables that the other statements build on. [[:space:]] is ASCII white space.
WITH lines AS NOT MATERIALIZED (
    SELECT 'archive' AS origin, line_id, server, NULL::TIMESTAMP AS shipped_at, value
    FROM access_log
    UNION ALL
    SELECT DISTINCT 'feed', line_id, server, shipped_at, value
    FROM log_feed
),
parsed_lines AS NOT MATERIALIZED (
    SELECT *,
        nullif(regexp_extract(value, '^([^[:space:]]+)[[:space:]]', 1), '') AS host,
        nullif(regexp_extract(
            value, '\[(\d{2}/[A-Za-z]{3}/\d{4}(?::\d{2}){3} [+-]\d{4})\]', 1
        ), '') AS "timestamp",
        coalesce(regexp_extract(
            value, '\][[:space:]]+"\w+[[:space:]]+([^[:space:]]+)[[:space:]]+HTTP[^"]*"', 1
        ), '') AS path,
        try_cast(regexp_extract(
            value, '"[[:space:]]+(\d+)(?:[[:space:]]+[^[:space:]]+)?[[:space:]]*$', 1
        ) AS INTEGER) AS status,
        try_cast(regexp_extract(
            value, '"[[:space:]]+[^[:space:]]+[[:space:]]+(\d+)[[:space:]]*$', 1
        ) AS BIGINT) AS content_size
    FROM lines
),
cleaned_lines AS NOT MATERIALIZED (
    SELECT * REPLACE (coalesce(content_size, 0) AS content_size),
        CASE WHEN strftime(clock, '%d/%b/%Y:%H:%M:%S') = "timestamp"[:20] AND year(clock) >= 1
            THEN clock END AS "time",
        "time"::DATE AS date,
        split_part(path, '?', 1) AS file
    FROM (SELECT *, try_strptime("timestamp"[:20], '%d/%b/%Y:%H:%M:%S') AS clock FROM parsed_lines)
),
parsed AS (FROM parsed_lines WHERE origin = 'archive'),
requests AS (FROM cleaned_lines WHERE origin = 'archive'),
feed_requests AS (FROM cleaned_lines WHERE origin = 'feed'),
archive_and_new_requests AS (
    FROM requests
    UNION ALL
    FROM feed_requests WHERE line_id NOT IN (SELECT line_id FROM access_log)
),
visit_requests AS NOT MATERIALIZED (
    SELECT *, sum(opens_visit) OVER (PARTITION BY origin, host ORDER BY place)::INTEGER AS visit_no
    FROM (
        SELECT *,
            row_number() OVER history AS place,
            coalesce(epoch("time" - lag("time") OVER history) > 1800, true)::INTEGER AS opens_visit,
            status IN (200, 304) AND (file LIKE '%/' OR file LIKE '%.html') AS is_view
        FROM cleaned_lines
        WHERE host IS NOT NULL AND "time" IS NOT NULL
        WINDOW history AS (PARTITION BY origin, host ORDER BY "time", line_id)
    )
),
page_views AS (
    SELECT host, visit_no, "time", date, file AS page,
        row_number() OVER (PARTITION BY host, visit_no ORDER BY place) AS view_no
    FROM visit_requests
    WHERE origin = 'archive' AND is_view
),
versions_online AS (
    SELECT origin, line_id, file_id, size_bytes
    FROM cleaned_lines r
    JOIN site_files f ON f.path = r.file
    WHERE "time" >= coalesce(published_at, '-infinity')
        AND "time" < coalesce(removed_at, 'infinity')
    QUALIFY file_id = max(file_id) OVER (PARTITION BY origin, line_id)
)

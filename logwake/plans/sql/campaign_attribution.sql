WITH known AS (FROM visit_requests WHERE origin = 'archive'),
touches AS (
    SELECT host, "time", place, file AS page,
        string_split(path[length(file) + 2:], '&') AS pieces,
        list_filter(pieces, lambda piece: piece LIKE 'from=%')[1][6:] AS campaign
    FROM known
    WHERE is_view AND campaign IS NOT NULL
),
credits AS (
    SELECT campaign, page, 0 AS touches,
        t.place IS NOT DISTINCT FROM min(t.place) OVER download AS is_first,
        t.place IS NOT DISTINCT FROM max(t.place) OVER download AS is_last,
        1 / count(*) OVER download AS share
    FROM (FROM known WHERE status IN (200, 206) AND file LIKE '%.pdf') d
    LEFT JOIN touches t
        ON t.host = d.host AND t.place < d.place AND epoch(d."time" - t."time") <= 604800
    WINDOW download AS (PARTITION BY d.line_id)
    UNION ALL
    SELECT campaign, page, 1, false, false, 0 FROM touches
)
SELECT campaign, page,
    sum(touches)::BIGINT AS touches,
    count(*) FILTER (is_first) AS first_touch,
    count(*) FILTER (is_last) AS last_touch,
    sum(share) AS shared_credit
FROM credits
GROUP BY campaign, page

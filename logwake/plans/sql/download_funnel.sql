WITH steps AS (
    SELECT *, min(place) FILTER (is_view AND file = '/') OVER (PARTITION BY host, visit_no) AS home
    FROM visit_requests
    WHERE origin = 'archive'
),
stages AS (
    SELECT min(date) AS date,
        min(home) AS first_home,
        min(place) FILTER (is_view AND file <> '/' AND place > home) AS first_other,
        max(place) FILTER (status IN (200, 206) AND file LIKE '%.pdf') AS last_download
    FROM steps
    GROUP BY host, visit_no
)
SELECT date,
    count(*) AS visits,
    count(first_home) AS saw_home,
    count(first_other) AS browsed,
    count(*) FILTER (last_download > first_other) AS downloaded
FROM stages
GROUP BY date

WITH spellings AS (
    SELECT translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM site_files
),
explained AS (
    SELECT file, host, CASE
        WHEN line_id IN (SELECT line_id FROM versions_online WHERE origin = 'archive') THEN 'online'
        WHEN EXISTS (FROM site_files f WHERE f.path = file AND removed_at <= "time") THEN 'removed'
        WHEN file IN (SELECT path FROM site_files) THEN 'not_yet_published'
        WHEN translate(file, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            IN (FROM spellings) THEN 'wrong_case'
        ELSE 'unknown'
    END AS cause
    FROM requests
    WHERE status = 404 AND "time" IS NOT NULL
)
SELECT file, cause, count(*) AS not_found, count(DISTINCT host) AS unique_hosts
FROM explained
GROUP BY file, cause

WITH known AS (FROM feed_requests WHERE host IS NOT NULL AND "time" IS NOT NULL),
triggers AS (
    SELECT host, "time" FROM known WHERE status IN (403, 404)
    QUALIFY count(*) OVER (
        PARTITION BY host ORDER BY "time" RANGE INTERVAL 599 SECONDS PRECEDING
    ) >= 10
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 3600) OVER (PARTITION BY host ORDER BY "time") AS ban_no
    FROM (
        SELECT *, epoch("time" - lag("time") OVER (PARTITION BY host ORDER BY "time")) AS pause
        FROM triggers
    )
),
bans AS (
    SELECT host, min("time") AS banned_from, max("time") + INTERVAL 1 HOUR AS banned_until,
        count(*) AS triggers
    FROM numbered
    GROUP BY host, ban_no
)
SELECT bans.*, count(known.host) AS blocked
FROM bans
LEFT JOIN known ON known.host = bans.host AND "time" > banned_from AND "time" < banned_until
GROUP BY ALL

SELECT host,
    count(*) AS requests,
    max(burst) AS peak_requests,
    first("time" ORDER BY burst DESC, "time") AS peak_start
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY host ORDER BY "time" RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING
    ) AS burst
    FROM requests
    WHERE host IS NOT NULL AND "time" IS NOT NULL
)
GROUP BY host

SELECT line_id, host, path, status, "time" AS failed_at, (
    SELECT min("time")
    FROM feed_requests retry
    WHERE retry.host = failure.host AND retry.path = failure.path
        AND retry.status BETWEEN 200 AND 399
        AND datediff('second', failure."time", retry."time") BETWEEN 1 AND 300
) AS recovered_at
FROM feed_requests failure
WHERE status BETWEEN 500 AND 599 AND host IS NOT NULL AND "time" IS NOT NULL AND path <> ''

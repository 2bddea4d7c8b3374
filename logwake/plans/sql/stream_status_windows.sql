WITH judged AS (
    SELECT *, date_trunc('hour', "time") AS hour_start,
        shipped_at > hour_start + INTERVAL 75 MINUTE AS is_late
    FROM feed_requests
    WHERE "time" IS NOT NULL
)
SELECT hour_start, status,
    count(*) FILTER (NOT is_late) AS requests,
    coalesce(sum(content_size) FILTER (NOT is_late), 0)::BIGINT AS bytes,
    count(*) FILTER (is_late) AS late_requests
FROM judged
GROUP BY hour_start, status

WITH deliveries AS (SELECT line_id, count(*) AS copies FROM log_feed GROUP BY line_id),
delays AS (
    SELECT *, ceil(datediff('microsecond', "time", shipped_at)::HUGEINT * 0.000001)::BIGINT AS delay
    FROM feed_requests JOIN deliveries USING (line_id)
)
SELECT server, shipped_at::DATE AS date,
    count(*) AS lines,
    sum(copies - 1)::BIGINT AS repeats,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay BETWEEN 0 AND 60) AS within_minute,
    count(*) FILTER (delay BETWEEN 61 AND 3600) AS within_hour,
    count(*) FILTER (delay > 3600) AS later,
    max(delay) AS max_delay_seconds
FROM delays
GROUP BY 1, 2

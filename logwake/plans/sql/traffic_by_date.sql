WITH dates AS (
    SELECT date,
        count(*) AS requests,
        count(DISTINCT host) AS unique_hosts,
        count(*) / nullif(unique_hosts, 0) AS avg_requests,
        count(*) FILTER (status = 404) AS not_found,
        sum(content_size)::BIGINT AS bytes
    FROM requests
    GROUP BY date
)
SELECT dates.*, dates.requests / week_before.requests - 1 AS weekly_change
FROM dates LEFT JOIN dates week_before ON week_before.date = dates.date - 7

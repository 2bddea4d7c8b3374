SELECT time_bucket(INTERVAL 5 MINUTE, "time") - to_minutes(earlier) AS window_start,
    count(*) AS requests,
    count(*) FILTER (status = 404) AS not_found,
    not_found / count(*) AS share
FROM (SELECT *, unnest([0, 5]) AS earlier FROM feed_requests WHERE "time" IS NOT NULL)
GROUP BY 1
HAVING not_found >= 5 AND not_found * 100 >= count(*) * 15

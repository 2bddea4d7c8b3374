SELECT page,
    count(*) AS views,
    count(*) FILTER (view_no = 1) AS entries,
    count(*) FILTER (next_time IS NULL) AS exits,
    count(*) FILTER (view_no = 1 AND next_time IS NULL) / nullif(entries, 0) AS bounce_rate,
    avg(epoch(next_time - "time")) AS avg_seconds
FROM (
    SELECT *, lead("time") OVER (PARTITION BY host, visit_no ORDER BY view_no) AS next_time
    FROM page_views
)
GROUP BY page

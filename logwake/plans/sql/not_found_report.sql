WITH missing AS (FROM requests WHERE status = 404),
paths AS (SELECT path AS item, count(*) AS n FROM missing GROUP BY 1),
hosts AS (SELECT host AS item, count(*) AS n FROM missing GROUP BY 1),
days AS (SELECT day(date) AS item, count(*) AS n FROM missing GROUP BY 1),
hours AS (SELECT hour("time") AS item, count(*) AS n FROM missing GROUP BY 1),
parts (report, place, item, n) AS (
    SELECT 'not_found_count', 1, NULL::VARCHAR, count(*) FROM missing
    UNION ALL
    SELECT 'top_not_found_paths', row_number() OVER (ORDER BY n DESC, item) AS place, *
    FROM paths QUALIFY place <= 20
    UNION ALL
    SELECT 'top_not_found_hosts', row_number() OVER (ORDER BY n DESC, item NULLS FIRST) AS place, *
    FROM hosts QUALIFY place <= 25
    UNION ALL
    SELECT 'top_not_found_days', row_number() OVER (ORDER BY n DESC, item NULLS FIRST) AS place, *
    FROM days QUALIFY place <= 5
    UNION ALL
    SELECT 'daily_not_found', row_number() OVER (ORDER BY item NULLS FIRST), * FROM days
    UNION ALL
    SELECT 'hourly_not_found', row_number() OVER (ORDER BY item NULLS FIRST), * FROM hours
)
SELECT report, place::INTEGER AS position, item, n AS count FROM parts

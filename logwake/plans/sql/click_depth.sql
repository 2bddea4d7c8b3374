WITH RECURSIVE edges AS (
    SELECT DISTINCT lag(page) OVER (PARTITION BY host, visit_no ORDER BY view_no) AS source, page
    FROM page_views
),
reached (page, depth, previous_page) USING KEY (page) AS (
    SELECT '/', 0, NULL::VARCHAR
    UNION ALL
    SELECT edges.page, min(reached.depth) + 1, min(source)
    FROM reached JOIN edges ON source = reached.page
    WHERE edges.page NOT IN (SELECT page FROM recurring.reached)
    GROUP BY edges.page
)
SELECT * FROM (SELECT DISTINCT page FROM page_views) LEFT JOIN reached USING (page)

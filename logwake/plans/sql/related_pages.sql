WITH nearby AS (
    SELECT host, visit_no, page, view_no + unnest([-3, -2, -1, 1, 2, 3]) AS view_no FROM page_views
),
pairs AS (
    SELECT a.page, b.page AS related_page, count(DISTINCT (host, visit_no)) AS together
    FROM page_views a JOIN nearby b USING (host, visit_no, view_no)
    WHERE a.page <> b.page
    GROUP BY ALL
),
pages AS (SELECT page, count(DISTINCT (host, visit_no)) AS visits FROM page_views GROUP BY page)
SELECT page,
    (row_number() OVER (PARTITION BY page ORDER BY together DESC, related_page))::INTEGER AS rank,
    related_page,
    together,
    together / visits AS confidence
FROM pairs JOIN pages USING (page)
WHERE together >= 2
QUALIFY rank <= 5

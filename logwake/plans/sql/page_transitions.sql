SELECT a.page AS from_page, b.page AS to_page,
    count(*) AS transitions,
    count(DISTINCT a.host) AS unique_hosts,
    count(*) / sum(count(*)) OVER (PARTITION BY a.page) AS share
FROM page_views a
JOIN page_views b ON b.host = a.host AND b.visit_no = a.visit_no AND b.view_no = a.view_no + 1
WHERE a.page <> b.page
GROUP BY a.page, b.page

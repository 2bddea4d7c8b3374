WITH items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY host, visit_no) AS basket, page FROM page_views
),
total AS (SELECT count(DISTINCT basket) AS n, greatest(5, n / 1000) AS needed FROM items),
singles AS (
    SELECT basket, page, count(*) OVER (PARTITION BY page) AS visits, visits / n AS support
    FROM items, total
    QUALIFY visits >= needed
),
pairs AS (
    SELECT basket, [a.page, b.page] AS pages, a.support * b.support AS expected
    FROM singles a JOIN singles b USING (basket), total
    WHERE a.page < b.page
    QUALIFY count(*) OVER (PARTITION BY a.page, b.page) >= needed
),
triples AS (
    SELECT basket, list_append(pages, page), expected * support
    FROM pairs JOIN singles USING (basket)
    WHERE pages[2] < page
)
SELECT pages, count(*) AS visits, count(*) / n AS support, count(*) / n / min(expected) AS lift
FROM (FROM pairs UNION ALL FROM triples), total
GROUP BY pages, n, needed
HAVING count(*) >= needed

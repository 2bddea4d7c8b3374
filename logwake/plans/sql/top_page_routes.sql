WITH collapsed AS (
    FROM page_views
    QUALIFY page IS DISTINCT FROM lag(page) OVER (PARTITION BY host, visit_no ORDER BY view_no)
),
walks AS (
    SELECT host, visit_no, page AS first_page,
        lead(page) OVER visit AS second_page,
        lead(page, 2) OVER visit AS third_page
    FROM collapsed
    WINDOW visit AS (PARTITION BY host, visit_no ORDER BY view_no)
),
routes AS (
    SELECT first_page, second_page, third_page,
        count(DISTINCT (host, visit_no)) AS visits,
        count(*) AS occurrences
    FROM walks
    WHERE third_page IS NOT NULL
    GROUP BY ALL
)
SELECT (row_number() OVER ranking)::INTEGER AS rank, *
FROM routes
WINDOW ranking AS (ORDER BY visits DESC, first_page, second_page, third_page)
QUALIFY rank <= 100
